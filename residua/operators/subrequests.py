"""Analyze the parts of a request that its shape excludes: subrequests after the first, and filter trees."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    concat,
    count,
    count_if,
    exists,
    flatten,
    get,
    lit,
    octet_length,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
    try_variant_get,
    when,
)

from residua.functions.fields import model_fields, source_label
from residua.operators.models import with_cached_flag
from residua.operators.requests import (
    MODEL_COLUMNS,
    filter_requests,
    is_slow,
    with_request_values,
)
from residua.policy import DEFAULT_POLICY, CachePolicy

_LEAVES_SCHEMA = (
    "array<struct<condition struct<taxon string, operator string>, depth int>>"
)
_MINIMAL_GROUP_JSON = '{"type":"group","clauses":[]}'

# Most trees have at most two levels, so the top two are parsed into structs up front.
_NODE_SCHEMA = (
    "struct<type string, taxon string, operator string, clauses array<variant>>"
)
_ROOT_SCHEMA = (
    f"struct<type string, taxon string, operator string, clauses array<{_NODE_SCHEMA}>>"
)


def _is_first_occurrence(items: Column, item: Column, index: Column) -> Column:
    """Check whether ``index`` is the first occurrence of ``item`` in ``items``.

    Counting first occurrences replaces a distinct count of log rows, which have no unique key.
    """
    return array_position(items, item) == index + 1


def later_subrequest_models(
    log: DataFrame, catalog: DataFrame, policy: CachePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate demand per model over all subrequests except the first of each request."""

    def is_later_and_complete(subrequest: Column, index: Column) -> Column:
        return (
            (index > 0)
            & subrequest.properties.data_sources.isNotNull()
            & subrequest.fields.isNotNull()
        )

    def to_model(subrequest: Column) -> Column:
        return struct(
            source_label(subrequest.properties.data_sources).alias("data_source"),
            model_fields(subrequest.fields, policy).alias("fields"),
        )

    demand = (
        filter_requests(with_request_values(log), policy)
        .filter(size("subrequests") > 1)
        .select(
            transform(F.filter("subrequests", is_later_and_complete), to_model).alias(
                "models"
            )
        )
        .select("models", posexplode_outer("models").alias("index", "model"))
        .filter(col("model").isNotNull())
        .groupBy(*(col("model")[name].alias(name) for name in MODEL_COLUMNS))
        .agg(
            count("*").alias("n_subrequests"),
            count_if(
                _is_first_occurrence(col("models"), col("model"), col("index"))
            ).alias("n_requests"),
        )
    )
    return with_cached_flag(demand, catalog)


def _is_group(node: Column) -> Column:
    return (node.type == "group") & node.clauses.isNotNull()


def _extract_leaves(nodes: Column, depth: Column) -> Column:
    leaves = F.filter(nodes, lambda node: node.type == "taxon_value")
    return transform(
        leaves, lambda leaf: struct(struct(leaf.taxon, leaf.operator), depth)
    ).cast(_LEAVES_SCHEMA)


def _flatten_filter_tree(root: Column, max_depth: Column) -> Column:
    """Collect a filter tree's leaves and their depths with a breadth-first traversal within each row."""

    def build_state(nodes: Column, leaves: Column) -> Column:
        return struct(nodes.alias("nodes"), leaves.alias("leaves"))

    def visit_level(state: Column, depth: Column) -> Column:
        clauses = flatten(F.filter(state.nodes, _is_group).clauses)
        children = transform(
            clauses, lambda clause: try_variant_get(clause, "$", _NODE_SCHEMA)
        )
        next_state = build_state(
            children, concat(state.leaves, _extract_leaves(state.nodes, depth))
        )
        return when(size(state.nodes) > 0, next_state).otherwise(state)

    depths = sequence(lit(1), max_depth)
    nested_leaves = aggregate(
        depths,
        build_state(root.clauses, array().cast(_LEAVES_SCHEMA)),
        visit_level,
        lambda state: state.leaves,
    )
    group_leaves = when(exists(root.clauses, _is_group), nested_leaves).otherwise(
        _extract_leaves(root.clauses, lit(1))
    )
    return when(_is_group(root), group_leaves).otherwise(
        _extract_leaves(array(root), lit(0))
    )


def request_filter_usage(
    log: DataFrame, policy: CachePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count filter usage per field and operator, at any depth of the requests' filter trees."""
    # Tree depth is bounded by the number of minimal groups that would fit in the JSON document.
    max_depth = (octet_length("info") / len(_MINIMAL_GROUP_JSON)).cast("int")
    leaf = col("leaf")
    is_first_in_request = _is_first_occurrence(
        col("leaves.condition"), leaf.condition, col("index")
    )
    return (
        filter_requests(
            with_request_values(log, f"scope struct<filters {_ROOT_SCHEMA}>"), policy
        )
        .select(
            "elapsed_ms",
            _flatten_filter_tree(get("subrequests", 0).scope.filters, max_depth).alias(
                "leaves"
            ),
        )
        .select("*", posexplode_outer("leaves").alias("index", "leaf"))
        .filter(leaf.isNotNull())
        .groupBy(
            leaf.condition.taxon.alias("taxon"),
            leaf.condition.operator.alias("operator"),
        )
        .agg(
            count("*").alias("n_clauses"),
            count_if(is_first_in_request).alias("n_requests"),
            count_if(is_first_in_request & is_slow(policy)).alias("n_slow"),
            F.max(leaf.depth).alias("max_depth"),
        )
    )
