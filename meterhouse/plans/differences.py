"""Compute a row-level diff of two warehouses with independently assigned surrogate keys.

Dimensions are matched on their attributes, which gives each member an id shared by both
warehouses. Fact tables are compared on the shared ids, and only the differing rows are decoded.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    equal_null,
    expr,
    map_from_entries,
    nvl2,
    when,
    xxhash64,
)

from meterhouse.operators.joins import lookup_join
from meterhouse.operators.keys import decode_key
from meterhouse.operators.skew import (
    HotKeys,
    find_hot_keys,
    estimate_plan_bytes,
    repartition_by_size,
)
from meterhouse.operators.unions import union_tagged
from meterhouse.plans.warehouse import TABLES, Warehouse
from meterhouse.scratch import materialize

IDS_PER_BLOCK = 64


@dataclass(frozen=True)
class Members:
    """Mapping of one dimension's members between two warehouses.

    ``matched`` has one row per distinct combination of attributes, with its ids in each build in
    ``_old`` and ``_new``. ``_shared`` is the smallest new id, a negative number if there is none,
    or null if all attributes are null, which matches a fact row with a null foreign key.
    ``shifts`` maps old ids to shared ids. ``aliases`` does the same for the few new ids that
    differ from their shared id, and ``last_id`` is the highest new id.
    """

    id_column: str
    content: list[str]
    matched: DataFrame
    shifts: DataFrame
    aliases: DataFrame | None
    last_id: int | None

    @classmethod
    def match(cls, old_df: DataFrame, new_df: DataFrame) -> "Members":
        """Match two builds of a dimension whose first column is a zero-based surrogate key."""
        id_column, *attributes = old_df.columns
        id_lists = [
            collect_list(when(col("_sign") == sign, col(id_column))) for sign in (-1, 1)
        ]
        any_non_null_sql = " OR ".join(f"isnotnull({name})" for name in attributes)
        shared_id_sql = (
            f"if({any_non_null_sql}, coalesce(array_min(_new), ~array_min(_old)), NULL)"
        )
        matched_df = materialize(
            _union_with_sign(old_df, new_df)
            .groupBy(*attributes)
            .agg(id_lists[0].alias("_old"), id_lists[1].alias("_new"))
            .withColumn("_shared", expr(shared_id_sql))
        )
        new_ids_df = matched_df.selectExpr("explode(_new) AS _id", "_shared")
        is_alias = ~equal_null("_id", "_shared")
        has_aliases, last_id = new_ids_df.agg(bool_or(is_alias), F.max("_id")).first()
        aliases_df = materialize(new_ids_df.filter(is_alias)) if has_aliases else None
        offsets_df = materialize(
            _compute_id_offsets(
                matched_df.selectExpr("explode(_old) AS _id", "_shared")
            )
        )
        return cls(id_column, attributes, matched_df, offsets_df, aliases_df, last_id)

    def differences(self) -> DataFrame:
        """Return the members whose row count differs between the two builds."""
        delta_df = self.matched.withColumn(
            "_excess", expr("bigint(size(_new) - size(_old))")
        )
        return _add_diff_counts(
            delta_df.filter("_excess != 0").select(*self.content, "_excess")
        )

    def share_old(
        self, df: DataFrame, column: str, key_sample_df: DataFrame
    ) -> DataFrame:
        """Remap a column of the old build's ids to shared ids."""
        block_sql = f"{column} div {IDS_PER_BLOCK} AS _block"
        slot_sql = f"int({column} % {IDS_PER_BLOCK})"
        with_block_df = df.selectExpr("*", block_sql)
        key_sample_df = key_sample_df.selectExpr("*", block_sql)
        joined_df = lookup_join(
            with_block_df, self.shifts, ["_block"], "left", keys_like=key_sample_df
        )
        shared_id_sql = f"{column} + _least + coalesce(get(_near, {slot_sql}), get(_far, {slot_sql}))"
        return joined_df.withColumn(column, expr(shared_id_sql)).select(*df.columns)

    def share_new(
        self, df: DataFrame, column: str, key_sample_df: DataFrame
    ) -> DataFrame:
        """Remap a column of the new build's ids to shared ids. Most are unchanged."""
        df = df.withColumn(
            column, when(df[column].between(0, self.last_id), df[column])
        )
        if self.aliases is None:
            return df
        aliases_df = self.aliases.withColumn(column, col("_id"))
        joined_df = lookup_join(
            df, aliases_df, [column], "left", keys_like=key_sample_df
        )
        return joined_df.withColumn(column, nvl2("_id", "_shared", column)).drop(
            "_id", "_shared"
        )

    def decode(self, df: DataFrame, column: str, key_sample_df: DataFrame) -> DataFrame:
        """Replace a column of shared ids with the dimension attributes, prefixed by the column's role."""
        role_prefix = column.removesuffix(self.id_column)
        members_df = self.matched.select("_shared", *self.content)
        prefixed_df = members_df.toDF(
            column, *(role_prefix + name for name in self.content)
        )
        return decode_key(df, prefixed_df, column, keys_like=key_sample_df)


def diff_fact_table(
    old: Warehouse, new: Warehouse, name: str, dimensions: Mapping[str, Members]
) -> DataFrame:
    """Return the decoded fact rows whose count differs between the two warehouses."""
    old_df, new_df = old.read(name), new.read(name)
    size_bytes = estimate_plan_bytes(old_df) + estimate_plan_bytes(new_df)
    members_by_column = {
        column: members
        for members in map(dimensions.get, TABLES[name].dimensions)
        for column in old_df.columns
        if column.endswith(members.id_column)
    }
    columns = old_df.columns
    id_columns = list(members_by_column)

    # Sample each build once to detect skew for the diff and all joins. Old ids are joined by block.
    block_keys = [
        [expr(f"{column} - {column} % {IDS_PER_BLOCK} AS {column}")]
        for column in id_columns
    ]
    old_hot_df, *hot_blocks = find_hot_keys(
        old.table(name).read(id_columns), [id_columns, *block_keys]
    )
    new_hot_df, *hot_ids = find_hot_keys(
        new.table(name).read(id_columns),
        [id_columns, *([column] for column in id_columns)],
    )
    old_df, old_hot_keys = _remap_to_shared_ids(
        old_df, old_hot_df, hot_blocks, members_by_column, Members.share_old
    )
    new_df, new_hot_keys = _remap_to_shared_ids(
        new_df, new_hot_df, hot_ids, members_by_column, Members.share_new
    )

    # Co-locate rows with the same ids so that the shuffle data compresses well.
    salts = [
        when(hot_keys.is_hot(), xxhash64(*columns))
        for hot_keys in (old_hot_keys, new_hot_keys)
        if hot_keys
    ]
    partition_key = F.hash(*id_columns, *salts)
    diff_df = (
        repartition_by_size(
            _union_with_sign(old_df, new_df), [partition_key], size_bytes
        )
        .groupBy(partition_key.alias("_place"), *columns)
        .agg(F.sum("_sign").alias("_excess"))
        .filter("_excess != 0")
        .drop("_place")
    )
    for (column, members), key_sample_df in zip(members_by_column.items(), hot_ids):
        diff_df = members.decode(diff_df, column, key_sample_df)
    return _add_diff_counts(diff_df)


def _remap_to_shared_ids(
    fact_df: DataFrame,
    hot_combinations_df: DataFrame,
    hot_key_samples: Sequence[DataFrame],
    members_by_column: Mapping[str, Members],
    remap_column: Callable,
) -> tuple[DataFrame, HotKeys]:
    """Return one build's fact table remapped to shared ids, and its hot id combinations."""

    def remap_ids(df: DataFrame) -> DataFrame:
        for (column, members), key_sample_df in zip(
            members_by_column.items(), hot_key_samples
        ):
            df = remap_column(members, df, column, key_sample_df)
        return df

    id_columns = list(members_by_column)
    if hot_combinations_df.isEmpty():
        return remap_ids(fact_df), HotKeys(id_columns)
    return remap_ids(fact_df), HotKeys.find(remap_ids(hot_combinations_df), id_columns)


def _compute_id_offsets(ids_df: DataFrame) -> DataFrame:
    """Compute the offset from each ``_id`` to its ``_shared`` id, packed into one row per id block.

    Adjacent ids usually have similar offsets, so ``_near`` stores each as a one-byte delta from the
    block's minimum offset, ``_least``. Blocks with larger deltas use ``_far``. This keeps the table
    under the broadcast threshold even when the dimension itself is far above it.
    """
    offset_entries = collect_list(expr(f"struct(_id % {IDS_PER_BLOCK}, _shared - _id)"))
    min_offset = F.min(col("_shared") - col("_id"))
    deltas_sql = (
        f"transform(sequence(0L, {IDS_PER_BLOCK - 1}L), slot -> _moved[slot] - _least)"
    )
    return (
        ids_df.groupBy(expr(f"_id div {IDS_PER_BLOCK} AS _block"))
        .agg(
            min_offset.alias("_least"), map_from_entries(offset_entries).alias("_moved")
        )
        .withColumn("_beyond", expr(deltas_sql))
        .selectExpr(
            "_block",
            "_least",
            "if(array_max(_beyond) < 128, try_cast(_beyond AS array<tinyint>), NULL) AS _near",
            "if(array_max(_beyond) < 128, NULL, _beyond) AS _far",
        )
    )


def _union_with_sign(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return union_tagged({-1: old_df, 1: new_df}, "_sign")


def _add_diff_counts(df: DataFrame) -> DataFrame:
    count_exprs = [
        "greatest(-_excess, 0) AS removed_rows",
        "greatest(_excess, 0) AS added_rows",
    ]
    return df.selectExpr("*", *count_exprs).drop("_excess")
