"""Tests for normalising field and source lists."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, reverse

from residua import CachePolicy
from residua.functions import fields
from tests.support import create_df


def apply_column_function(spark, function, values, data_type="array<string>"):
    df = create_df(spark, list(enumerate(values)), f"id int, value {data_type}")
    return [
        value
        for _, value in sorted(df.select("id", function(F.col("value"))).collect())
    ]


def test_parse_list_text_handles_nesting_and_whitespace(spark):
    texts = [
        '[\r\n\t"b",\n  ["a"],\n  [],\n  []\n]',
        "[]",
        '["7\\" screen", "x y"]',
        None,
    ]
    assert apply_column_function(spark, fields.parse_list_text, texts, "string") == [
        ["", "", "a", "b"],
        [""],
        ["7\\ screen", "x y"],
        None,
    ]


def test_all_empty_and_null_fields_are_dropped(spark):
    assert apply_column_function(
        spark, fields.drop_empty_fields, [["", "a", None, "", " "], None]
    ) == [["a", " "], None]


def test_source_label_sorts_by_code_point_and_keeps_duplicates(spark):
    source_lists = [["b", None, "a", "b"], [], ["\U0001f331", "Ａ", "Z"], None]
    assert apply_column_function(spark, fields.source_label, source_lists) == [
        "a, b, b",
        "",
        "Z, Ａ, \U0001f331",
        None,
    ]


def test_tag_fields_are_rewritten_in_place_using_first_matching_marker(spark):
    field_lists = [
        ["ad_name", "campaign_tags:geo"],
        ["lead_tags:x"],
        ["campaign_tags:adgroup_tags:"],
        ["AD_TAGS:x", None],
    ]
    assert apply_column_function(spark, fields.rewrite_tag_fields, field_lists) == [
        ["ad_name", "campaign_id"],
        ["ad_id"],
        ["adgroup_id"],
        ["AD_TAGS:x", None],
    ]


def test_cache_policy_configures_tag_and_required_fields(spark):
    custom_policy = CachePolicy(
        tag_fields=(("label:", "item_id"),), required_fields=("day",)
    )
    empty_policy = CachePolicy(tag_fields=(), required_fields=())
    requested = [["label:x", "ad_tags:y"]]
    actual = apply_column_function(
        spark, lambda col: fields.model_fields(col, custom_policy), requested
    )
    assert actual == [["ad_tags:y", "day", "item_id"]]
    assert apply_column_function(
        spark, lambda col: fields.model_fields(col, empty_policy), requested
    ) == [["ad_tags:y", "label:x"]]


def test_merge_field_lists_keeps_empty_lists_and_omits_null_lists(spark):
    df = create_df(
        spark,
        [
            (0, ["a", None], ["b", None], ["c", None]),
            (1, ["a"], None, []),
            (2, None, ["b"], None),
        ],
        "id int, base array<string>, extra array<string>, comparison array<string>",
    )
    merged = fields.merge_field_lists(df.base, df.extra, df.comparison)
    flattened = fields.flatten_fields(merged.base, merged.nested_lists)
    result_df = df.orderBy("id").select(merged.base, merged.nested_lists, flattened)
    assert [tuple(row) for row in result_df.collect()] == [
        (["a"], [["b", None], ["c"]], ["a", "b", None, "c"]),
        (["a"], [[]], ["a"]),
        (None, None, None),
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.none() | st.sampled_from(["", "date", "ad_tags:x"]) | st.text(max_size=3)
        ),
        min_size=10,
    )
)
def test_normalisation_ignores_order_and_is_idempotent(spark, field_lists):
    def normalise_variants(col):
        normalised = fields.model_fields(col)
        return array(
            normalised,
            fields.model_fields(reverse(col)),
            fields.model_fields(normalised),
        )

    for requested, results in zip(
        field_lists, apply_column_function(spark, normalise_variants, field_lists)
    ):
        expected = {
            "ad_id" if name == "ad_tags:x" else name for name in requested if name
        } | {"date", "account_id"}
        assert results == [sorted(expected)] * 3
