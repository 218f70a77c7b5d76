"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) as aggregations and joins.

A byte is modelled as eight binary decisions, each identified by the preceding bits of that byte.
Each decision has a tree whose nodes are the contexts of 0 to ``depth`` preceding bytes. A node's
Krichevsky-Trofimov (KT) estimate depends only on its counts of zeros and ones, not on their order,
so the trees can be built from counts: one aggregation per level bottom-up, then one join per level
top-down. A node has at most 256 children, so there is no key skew regardless of the corpus.

A gram is an n-gram packed into an integer. Its lowest byte is the one being predicted, and its
higher bytes are the context, from most to least recent.
"""

import math
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    greatest,
    lit,
    log,
    log10,
    log1p,
    when,
)

from eventferry.sources.folders import materialize

# A gram must fit in a signed 64-bit integer.
MAX_DEPTH = 6

_NODE_KEYS = ["context", "decision"]
_STIRLING_SHIFT = 8


def gram_log_probabilities(counts: DataFrame, depth: int) -> DataFrame:
    """Add the ``log10`` probability of each gram's predicted byte.

    ``counts`` is a materialized table with each ``gram`` and its training ``count``. The probability
    is a mixture of the leaf estimates over all prunings of the trees, each weighted by how well it
    encodes the training bytes. A gram with a count of 0 is scored without affecting the model.
    """
    decisions = _explode_bit_decisions(counts)
    levels = [materialize(_build_leaf_nodes(decisions), "level")]
    for context_length in reversed(range(depth)):
        levels.append(
            materialize(_build_parent_nodes(levels[-1], context_length), "level")
        )

    mixture_df = _accumulate_mixture(
        levels.pop().withColumns({"reach": lit(1.0), "one": lit(0.0)})
    )
    for context_length, level in enumerate(reversed(levels)):
        parents = mixture_df.withColumnRenamed("context", "parent")
        children = level.withColumn("parent", _truncate_context(context_length))
        mixture_df = _accumulate_mixture(children.join(parents, ["parent", "decision"]))

    bit_probability = when(col("bit") == 1, col("one")).otherwise(1 - col("one"))
    log_probabilities = (
        decisions.join(mixture_df, _NODE_KEYS)
        .groupBy("gram")
        .agg(F.sum(log10(bit_probability)).alias("log10"))
    )
    return counts.join(log_probabilities, "gram")


def _explode_bit_decisions(counts: DataFrame) -> DataFrame:
    """Explode each gram into eight rows. A ``decision`` is a leading 1 and then the preceding bits."""
    return counts.withColumn("place", explode(lit(list(range(8))))).selectExpr(
        "gram",
        "count",
        "gram >> 8 AS context",
        "int((gram & 255 | 256) >> (place + 1)) AS decision",
        "getbit(gram, place) AS bit",
    )


def _truncate_context(context_length: int) -> Column:
    return col("context").bitwiseAND((1 << 8 * context_length) - 1)


def _build_leaf_nodes(decisions: DataFrame) -> DataFrame:
    nodes = decisions.groupBy(*_NODE_KEYS).agg(
        F.sum(col("count") * (1 - col("bit"))).alias("zeros"),
        F.sum(col("count") * col("bit")).alias("ones"),
    )
    return nodes.withColumns({"log_weighted": _log_kt_estimate(), "stop": lit(1.0)})


def _build_parent_nodes(children: DataFrame, context_length: int) -> DataFrame:
    """Build parent nodes, averaging each KT estimate with the product of the child probabilities.

    ``stop`` is the fraction of the weighted probability contributed by the node's own estimate.
    """
    nodes = children.groupBy(
        _truncate_context(context_length).alias("context"), "decision"
    ).agg(
        F.sum("zeros").alias("zeros"),
        F.sum("ones").alias("ones"),
        F.sum("log_weighted").alias("split"),
    )
    log_kt = col("own")
    log_children = col("split")
    log_sum = greatest(log_kt, log_children) + log1p(exp(-F.abs(log_kt - log_children)))
    return nodes.withColumn("own", _log_kt_estimate()).select(
        *_NODE_KEYS,
        "zeros",
        "ones",
        (log_sum - math.log(2)).alias("log_weighted"),
        exp(log_kt - log_sum).alias("stop"),
    )


def _accumulate_mixture(nodes: DataFrame) -> DataFrame:
    """Add each node's contribution to ``one``, the probability of a 1 bit.

    ``reach`` is updated to the mixture weight remaining for the node's children.
    """
    return nodes.selectExpr(
        *_NODE_KEYS,
        "one + reach * stop * (ones + 0.5D) / (zeros + ones + 1) AS one",
        "reach * (1 - stop) AS reach",
    )


def _log_kt_estimate() -> Column:
    """Return the KT log probability of any sequence with a node's counts of zeros and ones."""
    zeros, ones = col("zeros"), col("ones")
    log_beta = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
    )
    return when(zeros + ones > 0, log_beta - math.log(math.pi)).otherwise(0.0)


def _log_gamma(value: Column) -> Column:
    """Approximate log-gamma with Stirling's series, shifting the argument for ten-digit accuracy."""
    shifted = value + _STIRLING_SHIFT
    square = shifted * shifted
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / square) / square) / square
    ) / shifted
    rising_factorial = reduce(mul, (value + step for step in range(_STIRLING_SHIFT)))
    return (
        (shifted - 0.5) * log(shifted)
        - shifted
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )
