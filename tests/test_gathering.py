"""Test that reading dimensions and the fact table share one shuffle. The keys are synthetic."""

from itertools import product

import pytest
from pyspark.sql.functions import length

from meterhouse.functions.packed import pack_string_key, unpack_string_key
from meterhouse.plans import facts, warehouse_sql
from meterhouse.plans.staging import load_staged
from meterhouse.plans.warehouse import Warehouse
from meterhouse.sources.layouts import CONSUMPTIONS
from meterhouse.sources.literals import create_literal_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    write_exports,
)


@pytest.fixture(scope="module")
def exports(tmp_path_factory, awkward_rows) -> str:
    """The edge-case exports, skewed so that one blank key holds half of the readings."""
    readings = awkward_rows["raw_consumptions"]
    blank_key_rows = [
        (None, 0, "", "10", 1.0, None, "test", 10**6 + n) for n in range(len(readings))
    ]
    tables = awkward_rows | {"raw_consumptions": [*readings, *blank_key_rows]}
    return write_exports(tmp_path_factory.mktemp("exports"), **tables)


@pytest.fixture(scope="module")
def numbered(spark, exports):
    return Warehouse(spark).read_or_build(exports, ["accounts", "meters", "rates"])


def test_packed_keys_round_trip(spark):
    texts = [
        None,
        "",
        "0",
        "00",
        "07",
        "7",
        "7\n",
        " 7",
        "A",
        "B",
        "F",
        "N",
        "O",
        "ΐḀ😀",
        "٧",
    ]
    pairs = list(product(texts, texts))
    key_cols = ["one", "other"]
    packed_df = create_literal_table(spark, pairs, "one string, other string").select(
        pack_string_key(key_cols)
    )
    unpacked_df = (
        packed_df.toDF("key").distinct().withColumns(unpack_string_key("key", key_cols))
    )
    assert_same_rows(unpacked_df.drop("key"), pairs)


def test_packed_key_uses_half_a_byte_per_digit(spark):
    df = create_literal_table(
        spark, [("01234567890", "123456789")], "account string, meter string"
    )
    assert df.select(length(pack_string_key(df.columns))).first()[0] == 11


def test_gathered_readings_are_not_reshuffled(spark, exports, numbered, as_if_large):
    readings_df = load_staged(spark, exports, CONSUMPTIONS).repartition(3, "file_row")
    with facts.gather_readings(readings_df) as gathered:
        assert (
            gathered.keys.count()
            > readings_df.select(*facts.READING_KEY).distinct().count()
        )
        fact_df = facts.consumptions(readings_df, *numbered, keys=gathered)
        downstream_plan, cache_scan, _ = get_physical_plan(fact_df).partition(
            "InMemoryTableScan"
        )
        assert cache_scan and "Exchange" not in downstream_plan
        assert_matches_sql(fact_df, exports, warehouse_sql.FACT_CONSUMPTIONS)


def test_gather_readings_lists_keys_without_count_action(
    spark, exports, as_if_large, monkeypatch
):
    readings_df = load_staged(spark, exports, CONSUMPTIONS)
    monkeypatch.setattr(
        type(readings_df), "count", lambda _: pytest.fail("a pass only to count")
    )
    for df in (readings_df, readings_df.filter("false")):
        with facts.gather_readings(df) as gathered:
            keys_df = gathered.keys.select(*facts.READING_KEY)
            assert set(keys_df.collect()) == set(
                df.select(*facts.READING_KEY).collect()
            )


def test_encode_raises_when_key_is_missing_from_dimension(
    spark, exports, numbered, as_if_large
):
    readings_df = load_staged(spark, exports, CONSUMPTIONS)
    accounts_df, meters_df, rates_df = numbered
    with facts.gather_readings(readings_df) as gathered, pytest.raises(
        Exception, match="no meter_id"
    ):
        gathered.encode(
            accounts_df, meters_df.filter("meter_id > 0"), rates_df
        ).collect()
