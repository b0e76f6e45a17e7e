"""Mix data sources to target weights using hierarchical token budgets.

Documents are grouped into the leaves of a hierarchy, such as domain, language and source. Each
node allocates its budget to its children by weight. A child with too few tokens contributes all of
them, and its shortfall is redistributed to its siblings; only their combined shortfall passes to
the parent's siblings. Each leaf then samples its documents over successive epochs, with a new
seeded order per epoch, until it reaches its budget.

Only the sampling cutoff is computed, from a histogram of the sampling keys. This avoids sorting
any leaf, and the texts are not shuffled as long as the leaf table can be broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txforge.operators.joins import lookup
from txforge.operators.rows import repeat_in_place
from txforge.sources.workspace import materialize_as_table


@dataclass(frozen=True)
class MixLevel:
    """One level of the mixing hierarchy.

    Attributes:
        key: Grouping column or expression, cast to string to name the nodes. Null is its own node.
        weights: Weight of each named node relative to its siblings. Weights need not sum to 1.
        other: Default weight for unlisted nodes. A node with weight 0 is excluded.
        size_power: Each weight is multiplied by the node's token count raised to this power. With
            equal weights, 0 gives siblings equal shares and 1 preserves their original proportions.
    """

    key: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    other: float = 1.0
    size_power: float = 0.0

    def __post_init__(self) -> None:
        if min([self.other, *self.weights.values()]) < 0:
            raise ValueError("weights cannot be negative")

    @property
    def name(self) -> Column:
        """The name of a document's node at this level."""
        return (F.col(self.key) if isinstance(self.key, str) else self.key).cast(
            "string"
        )

    def weight(self, name: Column, token_count: Column) -> Column:
        """Return the weight of node `name`, scaled by `token_count` raised to `size_power`."""
        pairs = (F.lit(item) for pair in self.weights.items() for item in pair)
        named_weight = F.try_element_at(
            F.create_map(*pairs).cast("map<string, double>"), name
        )
        return F.coalesce(named_weight, F.lit(self.other)) * F.pow(
            token_count, self.size_power
        )


@dataclass(frozen=True)
class MixRecipe:
    """Configuration for a data mix.

    Attributes:
        levels: Hierarchy levels, ordered from root to leaf.
        total_tokens: Total token budget. Defaults to `corpus_share` times the corpus token count.
        max_epochs: Maximum passes over each leaf. The mix falls short of the budget if this limit
            leaves too few tokens.
    """

    levels: Sequence[MixLevel]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0


def plan_budgets(docs: DataFrame, recipe: MixRecipe, token_count: Column) -> DataFrame:
    """Return each leaf's `path` of node names, `n_docs`, `n_tokens` and token `budget`."""
    return _compute_budgets(
        _count_document_tokens(docs, recipe, token_count), recipe
    ).drop("leaf")


def mix_to_weights(
    docs: DataFrame, recipe: MixRecipe, token_count: Column
) -> DataFrame:
    """Sample documents from each leaf until its token budget is reached.

    A leaf exceeds its budget by less than one document. The sampling order depends only on the
    seed, the epoch, `doc_id` and `text`, any of which may be null. Rows with the same `doc_id` and
    `text` are sampled together.

    Args:
        token_count: Number of tokens per document. Null and negative values are treated as 0.

    Returns:
        One row each time a document is sampled, with all input columns and a zero-based `epoch`
        that overwrites any input column of that name.
    """
    doc_tokens = materialize_as_table(_count_document_tokens(docs, recipe, token_count))
    plan = _compute_budgets(doc_tokens, recipe).filter("budget > 0")
    plan = materialize_as_table(
        plan.select(
            "leaf",
            F.expr("budget div n_tokens").alias("full_epochs"),
            (F.col("budget") % F.col("n_tokens")).alias("wanted"),
            F.ceil(F.sqrt("n_docs")).alias("n_bins"),
        )
    )
    cutoffs = plan.join(
        _find_sampling_cutoffs(doc_tokens, plan, recipe.seed), "leaf", "left"
    )
    cutoffs = materialize_as_table(cutoffs.select("leaf", "full_epochs", "last_draw"))

    rows = docs.select(F.struct("*").alias("row"), *_build_identity_columns(recipe))
    in_last_epoch = F.coalesce(
        _sampling_key(recipe.seed) <= F.col("last_draw"), F.lit(False)
    )
    n_repeats = F.col("full_epochs") + in_last_epoch.cast("int")
    sampled = repeat_in_place(
        lookup(rows, cutoffs, ["leaf"], "inner"), n_repeats, "reading"
    )
    row = F.col("row").withField("epoch", (F.col("reading") - 1).cast("int"))
    return sampled.select(row.alias("row")).select("row.*")


def _build_identity_columns(recipe: MixRecipe) -> list[Column]:
    """Build the non-null `leaf` string key and the document's `identity` hash."""
    path = F.array(*(level.name for level in recipe.levels))
    return [
        F.to_json(path).alias("leaf"),
        F.xxhash64("doc_id", "text").alias("identity"),
    ]


def _count_document_tokens(
    docs: DataFrame, recipe: MixRecipe, token_count: Column
) -> DataFrame:
    n_tokens = F.greatest(token_count.cast("bigint"), F.lit(0))
    return docs.select(*_build_identity_columns(recipe), n_tokens.alias("n_tokens"))


def _sampling_key(seed: int) -> Column:
    """Return the seeded hash that orders documents in their leaf's final, partial epoch."""
    return F.xxhash64(F.lit(seed), "full_epochs", "identity")


def _compute_budgets(doc_tokens: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Aggregate available tokens bottom-up, then allocate budgets top-down."""
    leaves = doc_tokens.groupBy("leaf").agg(
        F.count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    leaves = materialize_as_table(
        leaves.withColumn("path", F.from_json("leaf", "array<string>"))
    )
    nodes = leaves.withColumn("supply", F.floor(F.col("n_tokens") * recipe.max_epochs))

    nodes_by_level = []
    for depth, level in reversed(list(enumerate(recipe.levels))):
        weight = level.weight(F.get("path", depth), F.col("n_tokens"))
        supply = F.when(weight > 0, F.col("supply")).otherwise(0)
        nodes = nodes.withColumns(
            {"parent": F.slice("path", 1, depth), "weight": weight, "supply": supply}
        )
        nodes_by_level.append(nodes)
        nodes = nodes.groupBy(F.col("parent").alias("path")).agg(
            F.sum("n_tokens").alias("n_tokens"), F.sum("supply").alias("supply")
        )

    total_budget = F.coalesce(
        F.lit(recipe.total_tokens), F.col("n_tokens") * recipe.corpus_share
    )
    nodes = nodes.withColumn("budget", total_budget)
    for children in reversed(nodes_by_level):
        parents = nodes.select(
            F.col("path").alias("parent"), F.col("budget").alias("to_divide")
        )
        nodes = _allocate_sibling_budgets(children.join(parents, "parent"))
    budget = F.round("budget").cast("bigint").alias("budget")
    return nodes.select("leaf", "path", "n_docs", "n_tokens", budget)


def _allocate_sibling_budgets(siblings: DataFrame) -> DataFrame:
    """Allocate each parent's budget to its children by weighted water-filling.

    Each node gets min(supply, weight * rate), with one rate shared by all siblings. With siblings
    ordered by supply / weight, each yields a candidate rate: the remaining budget per unit of
    remaining weight if all earlier siblings are exhausted. The highest rate uses the full budget.
    """
    parent_window = Window.partitionBy("parent")
    asc_window = parent_window.orderBy(F.try_divide("supply", "weight"), "path")
    prefix_window = asc_window.rowsBetween(Window.unboundedPreceding, 0)
    desc_window = parent_window.orderBy(
        F.try_divide("supply", "weight").desc(), F.desc("path")
    )
    suffix_window = desc_window.rowsBetween(Window.unboundedPreceding, 0)
    residual = F.col("to_divide") - (
        F.sum("supply").over(prefix_window) - F.col("supply")
    )
    rates = siblings.withColumn(
        "rate", F.try_divide(residual, F.sum("weight").over(suffix_window))
    )
    uncapped_budget = F.col("weight") * F.max("rate").over(parent_window)
    return rates.withColumn("budget", F.least("supply", uncapped_budget))


def _find_sampling_cutoffs(
    doc_tokens: DataFrame, plan: DataFrame, seed: int
) -> DataFrame:
    """Return (leaf, last_draw), the sampling key at which a partial epoch reaches `wanted` tokens.

    Split each leaf's key range into about sqrt(n_docs) bins, find the bin that contains the cutoff,
    then find the cutoff document within that bin.
    """
    keyed = lookup(doc_tokens, plan.filter("wanted > 0"), ["leaf"], "inner")
    keyed = keyed.withColumn("draw", _sampling_key(seed))
    keyed = keyed.withColumn("bin", F.floor(F.col("draw") / 2.0**64 * F.col("n_bins")))
    cutoff_bins = materialize_as_table(_find_cutoff_step(keyed, "bin"))
    candidates = lookup(keyed.drop("wanted"), cutoff_bins, ["leaf", "bin"], "inner")
    return _find_cutoff_step(candidates, "draw").select(
        "leaf", F.col("draw").alias("last_draw")
    )


def _find_cutoff_step(df: DataFrame, step_col: str) -> DataFrame:
    """Find the `step_col` value at which each leaf's cumulative token count reaches `wanted`.

    In the result, `wanted` is the number of tokens still needed from that step.
    """
    steps = df.groupBy("leaf", "wanted", step_col).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    window = (
        Window.partitionBy("leaf")
        .orderBy(step_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    remaining_tokens = F.col("wanted") - (
        F.sum("n_tokens").over(window) - F.col("n_tokens")
    )
    cutoffs = steps.withColumn("wanted", remaining_tokens).filter(
        "wanted BETWEEN 1 AND n_tokens"
    )
    return cutoffs.select("leaf", step_col, "wanted")
