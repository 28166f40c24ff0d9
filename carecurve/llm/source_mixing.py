"""Mix a corpus to target shares of source, language and topic.

Iterative proportional fitting rakes the token weight of each (source,
language, topic) cell until all three marginals meet their targets. Documents
are then sampled with probabilities in proportion to their cell's weight per
token, calibrated so that the expected tokens meet the budget although no
document is taken more than once.

Everything is DataFrame operations on the table of cells and one join of the
documents to it. Documents are never grouped: a source that holds a third of
them only adds to sums.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecurve.plans.joins import MAX_BROADCAST_ROWS, lookup_join
from carecurve.session import ensure_checkpoint_dir

#: Without given targets a share is raised to this power, which lifts small sources, languages and topics.
TEMPER = 0.5
KEPT_TOKENS = 0.5
ROUNDS, CLOSE_ENOUGH = 20, 0.005
SEED = 23
#: A token is about so many bytes.
BYTES_PER_TOKEN = 4
DIMENSIONS = ("source", "lang", "topic")


def topic_of(text: Column) -> Column:
    """A coarse topic by the marks a text holds: tables, contacts, questions or prose."""
    return (F.when(text.contains("|"), "tables").when(text.contains("@"), "contacts")
            .when(text.contains("?"), "questions").otherwise("prose"))


def token_estimate(text: Column) -> Column:
    """Tokens by byte length, at least 1, so that empty texts can be sampled too."""
    return F.greatest(F.coalesce(F.octet_length(text), F.lit(0)) / BYTES_PER_TOKEN, F.lit(1.0))


def tempered_targets(cells: DataFrame, dimension: str, temper: float = TEMPER) -> DataFrame:
    """Target share of each value of ``dimension``: its share of tokens to the power ``temper``, scaled to sum to 1."""
    sums = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(temper)).alias("share"))
    total = sums.agg(F.sum("share")).first()[0]
    return sums.withColumn("share", F.col("share") / F.lit(total))


def raked(cells: DataFrame, targets: Mapping[str, DataFrame], rounds: int = ROUNDS) -> DataFrame:
    """Fit ``weight`` of the cells (with tokens) to the target shares of every dimension.

    ``targets`` maps a dimension to a table of its values and their shares;
    values without a target get no weight. Stops when no marginal is off by more
    than ``CLOSE_ENOUGH`` of its target.

    Cells keep their targets in columns, and each marginal is fitted by a query
    of its own. One query for a whole round would hold every step several times
    and take much of the driver's memory to plan. So would shuffles of a few
    cells: up to ``MAX_BROADCAST_ROWS`` of them are summed in one task.
    """
    few = cells.count() <= MAX_BROADCAST_ROWS
    columns = cells.columns
    fitted = (cells.coalesce(1) if few else cells).withColumn("weight", F.col("tokens").cast("double"))
    for dimension, shares in targets.items():
        shares = shares.select(dimension, F.col("share").alias(f"_{dimension}"))
        fitted = fitted.join(F.broadcast(shares) if few else shares, dimension, "left")
    fitted = fitted.withColumn("_off", F.lit(0.0)).checkpoint()
    for _ in range(rounds):
        off = F.lit(0.0)
        for dimension in targets:
            share = F.coalesce(F.first(f"_{dimension}"), F.lit(0.0))
            factors = (fitted.coalesce(1) if few else fitted).groupBy(dimension).agg(
                F.when(F.sum("weight") > 0, share / F.sum("weight")).otherwise(0.0).alias("_factor"))
            factor = F.col("_factor")
            fitted = (fitted.join(F.broadcast(factors) if few else factors, dimension)
                      .withColumns({"weight": F.col("weight") * factor,
                                    "_off": F.greatest(off, F.when(factor > 0, F.abs(F.log(factor))).otherwise(0.0))})
                      .drop("_factor").checkpoint())
            off = F.col("_off")
        # After the first round weights sum to 1, so a factor of 1 means that a marginal fits.
        furthest = fitted.agg(F.max("_off")).first()[0]
        if furthest is None or furthest < CLOSE_ENOUGH:
            break
    return fitted.select(*columns, "weight")


def calibrated_rate(cells: DataFrame, budget: float, passes: int = 4, steps: int = 32) -> float:
    """The rate r for which the sum of tokens * min(1, r * weight / tokens) over all cells is ``budget``."""
    ratio = F.col("weight") / F.col("tokens")
    low, high = 0.0, cells.where("weight > 0").agg(F.max(F.col("tokens") / F.col("weight"))).first()[0] or 0.0
    if not high:
        return 0.0
    low = high * 1e-12
    for _ in range(passes):
        grid = [low * (high / low) ** (i / steps) for i in range(steps + 1)]
        sums = cells.agg(*[F.sum(F.col("tokens") * F.least(F.lit(1.0), ratio * r)) for r in grid]).first()
        at = next((i for i, s in enumerate(sums) if s >= budget), steps)
        low, high = grid[max(0, at - 1)], grid[at]
    return high


def mixing_decisions(documents: DataFrame, topic: Column | None = None, kept_tokens: float = KEPT_TOKENS,
                     targets: Mapping[str, DataFrame] | None = None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document with its cell, estimated tokens, sampling probability and whether it is sampled.

    ``kept_tokens`` is the share of all tokens to keep. Missing sources and
    languages are values of their own (""). A document's draw depends on its id
    only, so repeated rows are sampled together. The document stands in the
    column ``document`` as a struct, so no column name can clash.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    words = F.col(text)
    whole = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    keyed = documents.select(
        whole.alias("document"), F.col(id).alias("id"), F.coalesce("source", F.lit("")).alias("source"),
        F.coalesce("lang", F.lit("")).alias("lang"),
        F.coalesce(topic if topic is not None else topic_of(words), F.lit("")).alias("topic"),
        token_estimate(words).alias("tokens"))
    cells = keyed.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")).checkpoint()
    fitted = raked(cells, targets or {d: tempered_targets(cells, d) for d in DIMENSIONS})
    budget = kept_tokens * (cells.agg(F.sum("tokens")).first()[0] or 0.0)
    rate = calibrated_rate(fitted, budget)
    chances = fitted.select(*DIMENSIONS, F.least(F.lit(1.0), F.col("weight") / F.col("tokens") * rate).alias("probability"))
    uniform = F.pmod(F.xxhash64("id", F.lit(SEED)), F.lit(1 << 52)) / float(1 << 52)
    return (lookup_join(keyed, chances, DIMENSIONS, salt_from=["id"])
            .withColumn("sampled", uniform < F.col("probability")))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The sampled documents; all columns stay. Takes the options of ``mixing_decisions``."""
    return mixing_decisions(documents, **options).where("sampled").select("document.*")
