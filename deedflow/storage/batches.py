"""Parquet tables written in labelled batches, for incremental and streaming jobs.

Each batch is written to its own folder and becomes visible only once Spark commits the write, so an
interrupted job leaves the table unchanged. Writes are idempotent: a batch whose label already
exists is skipped. Nothing is rewritten in place. A table supports only one writer at a time.

Large batches are hash-bucketed into subfolders by the first key. When there are too many folders,
the newest are compacted into one that supersedes them. Lookups prune buckets by key and push a
key-range predicate down to the sorted files. Non-matching rows are filtered during the scan, so
shuffle size depends on the rows requested rather than on the size of the table.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial, reduce
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.errors import MissingTableError
from deedflow.functions.sql import literal, quoted
from deedflow.operators import joins
from deedflow.operators.ordering import first_per_key
from deedflow.operators.partitions import align_partition_count, sized_shuffle
from deedflow.storage import paths
from deedflow.storage.paths import (
    child,
    escape_glob,
    list_committed_datasets,
    overwrite_writer,
)

BUCKET_BYTES = 64 << 20
_MAX_BUCKETS = 1 << 16
# Estimated size of a stored value, used to choose a batch's bucket count before writing it.
_VALUE_BYTES = 4
# Tables below this fraction of a bucket are joined in full, which is faster than planning a lookup.
_SMALL_FRACTION = 1 / 16
_SEQUENCE, _PART = "_sequence", "_part"


class _Folder(NamedTuple):
    """A parsed folder name: ``<sequence>-<label>`` for a batch, or ``<sequence>-+<first>+<buckets>`` if compacted.

    A compacted folder supersedes the folders from ``first`` onward. Bucketed batches end in ``@<buckets>``.
    Labels are percent-encoded, so they never contain ``+`` or ``@``. Folders partitioned by value have 0 buckets.
    """

    name: str
    sequence: int
    label: str
    first: int
    buckets: int

    @classmethod
    def named(cls, name: str) -> "_Folder":
        sequence, _, suffix = name.partition("-")
        label, _, batch_buckets = suffix.partition("@")
        first, buckets = label.split("+")[1:] or (sequence, batch_buckets or 1)
        return cls(name, int(sequence), label, int(first), int(buckets))

    @property
    def is_merged(self) -> bool:
        return self.label.startswith("+")


class _BatchFolders:
    """Tracks a table's committed folders, listed once when the table is opened."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        merge_after: int = 20,
        bucket_bytes: int | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self.keys = list(keys)
        self.merge_after = merge_after
        self.bucket_bytes = bucket_bytes or BUCKET_BYTES
        self._folders = list(
            map(_Folder.named, list_committed_datasets(spark, self.path))
        )
        self._found_at_opening = len(self._folders)
        self._bytes = cache(
            lambda folder: paths.get_content_summary(
                spark, child(self.path, folder.name)
            )[0]
        )
        self._schema = None

    @property
    def exists(self) -> bool:
        return bool(self._folders)

    def __contains__(self, label: str) -> bool:
        return bool(self._labelled(label))

    def batch(self, label: str) -> DataFrame:
        """Return the rows written by the batch with this label."""
        return self._scan(self._labelled(label)).drop(_SEQUENCE)

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._current(self._live()).drop(_SEQUENCE)

    def _current(self, folders: Sequence[_Folder]) -> DataFrame:
        return self._scan(folders)

    def _labelled(self, label: str) -> list[_Folder]:
        encoded = quote(label, safe="")
        return [folder for folder in self._folders if folder.label == encoded]

    def _live(self) -> list[_Folder]:
        live: list[_Folder] = []
        for folder in self._folders:
            live = [*[older for older in live if older.sequence < folder.first], folder]
        return live

    def _is_small(self, folders: Sequence[_Folder]) -> bool:
        return sum(map(self._bytes, folders)) <= self.bucket_bytes * _SMALL_FRACTION

    @property
    def _next_sequence(self) -> int:
        return self._folders[-1].sequence + 1 if self._folders else 0

    def _add(self, label: str, df: DataFrame, expected_rows: int = 0) -> None:
        if label in self:
            return
        estimated_bytes = expected_rows * len(df.columns) * _VALUE_BYTES
        num_buckets = align_partition_count(
            self.spark, min(estimated_bytes / self.bucket_bytes, _MAX_BUCKETS)
        )
        suffix = quote(label, safe="")
        df = df.withColumn(_SEQUENCE, F.lit(self._next_sequence))
        if num_buckets == 1:
            self._write(suffix, df)
        else:
            self._write(
                f"{suffix}@{num_buckets}",
                self._sorted(df.withColumn(_PART, self._bucket(num_buckets, False))),
            )
            if not self._bytes(self._folders[-1]):
                # An empty partitioned write produces no data files, so add an empty one to record the schema.
                df.limit(0).write.mode("append").parquet(
                    child(self.path, self._folders[-1].name)
                )
        self._merge_newest()

    def _write(self, suffix: str, df: DataFrame) -> None:
        name = f"{self._next_sequence:09d}-{suffix}"
        writer = overwrite_writer(df).options(**paths.ZSTD_OPTIONS)
        writer.parquet(
            child(self.path, name), partitionBy=_PART if _PART in df.columns else None
        )
        self._schema = df.drop(_PART).schema
        self._folders.append(_Folder.named(name))

    def _merge_newest(self) -> None:
        """Compact the newest folders if there are too many; otherwise bucket the latest batch if it is large.

        An older folder is included only once the newer ones total half its size, which limits write amplification.
        """
        live = self._live()
        start = len(live) - 1
        total_bytes = self._bytes(live[-1])
        needs_compaction = len(live) > self.merge_after
        if not needs_compaction and not (
            self.keys and live[-1].buckets < 2 and total_bytes > self.bucket_bytes
        ):
            return
        while needs_compaction and start:
            if start < self.merge_after and self._bytes(live[start - 1]) > max(
                2 * total_bytes, self.bucket_bytes
            ):
                break
            start -= 1
            total_bytes += self._bytes(live[start])
        num_buckets = (
            min(
                _MAX_BUCKETS,
                1 << math.ceil(math.log2(max(1, total_bytes / self.bucket_bytes))),
            )
            if self.keys
            else 1
        )
        df = self._current(live[start:])
        if num_buckets > 1:
            df = self._sorted(
                df.withColumn(_PART, self._bucket(num_buckets, True)).hint(
                    "rebalance", _PART
                )
            )
        self._write(f"+{live[start].first}+{num_buckets}", df)

    def _bucket(self, num_buckets: int, is_merged: bool) -> Column:
        """Return the bucket ID expression. Uncompacted batches use Spark's shuffle hash to avoid another shuffle."""
        hash_sql = (
            f"xxhash64(string({self.keys[0]}))"
            if is_merged
            else f"hash({self.keys[0]})"
        )
        return F.expr(f"pmod({hash_sql}, {num_buckets})")

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(_PART, *reversed(self.keys))

    def _scan(
        self,
        folders: Sequence[_Folder],
        bucket_ids: Mapping[_Folder, Sequence[int]] | None = None,
    ) -> DataFrame:
        if not folders:
            raise MissingTableError(f"No such batch has been written to {self.path}.")
        reader = self.spark.read.option("recursiveFileLookup", True)
        self._schema = (
            self._schema
            or reader.parquet(
                escape_glob(child(self.path, self._folders[-1].name))
            ).schema
        )
        locations = []
        for folder in folders:
            location = child(self.path, folder.name)
            if (
                bucket_ids is None
                or folder.buckets < 2
                or len(bucket_ids[folder]) == folder.buckets
            ):
                locations.append(location)
            else:
                bucket_dirs = {
                    f"{_PART}={bucket_id}" for bucket_id in bucket_ids[folder]
                }
                locations += map(
                    partial(child, location),
                    bucket_dirs.intersection(paths.children(self.spark, location)),
                )
        return reader.schema(self._schema).parquet(*map(escape_glob, locations))

    def _matching(self, keys_df: DataFrame, exact: bool = True) -> DataFrame:
        """Return the stored rows matching ``keys_df``, which must contain at least the first key column."""
        live = self._live()
        if self._is_small(live):
            return joins.null_safe_semi_join(self._scan(live), keys_df)
        keys_df = joins.cast_to_match(keys_df, self._scan(live[-1:]))
        key_cols = ", ".join(keys_df.columns)
        size_exprs = (
            f"approx_count_distinct(xxhash64({key_cols}))",
            f"coalesce(max({joins.row_size_sql(keys_df)}), 0)",
        )
        key_ranges = map(
            "struct(string(min({0})), string(max({0})), bool_or({0} IS NULL))".format,
            keys_df.columns,
        )
        bucketed = [folder for folder in live if folder.buckets > 1]
        bucket_ids = F.array(
            *[
                F.collect_set(self._bucket(folder.buckets, folder.is_merged))
                for folder in bucketed
            ]
        )
        bucket_ids, num_keys, key_bytes, *key_ranges = keys_df.select(
            bucket_ids, *map(F.expr, [*size_exprs, *key_ranges])
        ).first()
        df = self._scan(live, dict(zip(bucketed, bucket_ids)))
        for (name, data_type), (low, high, has_null) in zip(keys_df.dtypes, key_ranges):
            bounds = [
                f"CAST({'NULL' if bound is None else literal(bound)} AS {data_type})"
                for bound in (low, high)
            ]
            df = df.filter(
                f"{name} BETWEEN {' AND '.join(bounds)} OR {name} IS NULL AND {bool(has_null)}"
            )
        if num_keys * key_bytes <= joins.BROADCAST_BYTES:
            return joins.null_safe_semi_join(df, keys_df, broadcast=True)

        bloom_keys = keys_df if exact else keys_df.select(self.keys[0])
        candidates = (
            joins.with_bloom_filter_flag(df, bloom_keys, num_keys, "_likely")
            .filter("_likely")
            .drop("_likely")
        )
        if not exact:
            return candidates
        # A struct join key is null-safe and lets deduplication reuse the join's shuffle.
        join_key = f"struct({key_cols}) AS _key"
        join_sides = candidates.selectExpr("*", join_key), keys_df.selectExpr(
            join_key
        ).distinct().hint("merge")
        salt_cols = ", ".join(map(quoted, df.columns))
        return joins.salted_join(
            *join_sides,
            "_key",
            "inner",
            spread_by=salt_cols,
            counted=df.selectExpr(join_key),
        ).drop("_key")


class AppendTable(_BatchFolders):
    """An append-only table. ``keys`` are required only for lookups."""

    def append(self, label: str, df: DataFrame) -> None:
        """Append ``df``, unless a batch with this label already exists."""
        self._add(label, df)

    def lookup(
        self, keys_df: DataFrame, before: str | None = None, exact: bool = True
    ) -> DataFrame:
        """Return the rows matching ``keys_df``, optionally only from batches preceding the label ``before``.

        With ``exact=False`` the result may include false positives, which saves a shuffle if a key join follows.
        """
        df = self._matching(keys_df, exact)
        if before is not None:
            df = df.filter(f"{_SEQUENCE} < {self._labelled(before)[0].sequence}")
        return df.drop(_SEQUENCE)

    def compact(self, partition_col: str, rows_per_file: int = 16_000_000) -> None:
        """Compact the table into a small number of files, partitioned by ``partition_col``.

        Superseded data files are deleted only if this instance wrote them. Their folders are
        kept so that the batch labels are still recognized.
        """
        live = self._live()
        if [folder.buckets for folder in live] in ([], [0]):
            return
        df = self._scan(live).selectExpr(
            "*", f"coalesce(string({partition_col}), '') AS {_PART}"
        )
        large_partitions = (
            df.groupBy(_PART)
            .agg(F.expr(f"count(*) DIV {rows_per_file} + 1 AS _files"))
            .filter("_files > 1")
        )
        salt_cols = ", ".join(df.columns)
        output_df = joins.skew_aware_join(
            df, large_partitions, _PART, spread_by=salt_cols
        )
        output_df = output_df.repartition(
            _PART, F.expr(f"pmod(hash({salt_cols}), coalesce(_files, 1))")
        ).drop("_files")
        self._write(f"+{live[0].first}+0", output_df)
        for folder in self._folders[self._found_at_opening : -1]:
            paths.drop_data_files(self.spark, child(self.path, folder.name))


class KeyedTable(_BatchFolders):
    """A merge-on-read table with one current row per key. Null is a valid key value.

    Each batch stores only changed rows, and reads return the latest version of each key.
    """

    def lookup(self, *key_dfs: DataFrame) -> DataFrame:
        """Return the current rows matching any of ``key_dfs``, which must contain only key columns."""
        return self._newest(reduce(DataFrame.union, map(self._matching, key_dfs))).drop(
            _SEQUENCE
        )

    def upsert(self, label: str, df: DataFrame, expected_rows: int = 0) -> None:
        """Upsert ``df``, which must have one row per key, unless a batch with this label already exists.

        If ``df`` is already hash-partitioned by the first key, pass an estimate as ``expected_rows``
        so that a large batch is written directly into buckets instead of being rewritten.
        """
        self._add(label, df, expected_rows)

    def merge(
        self, label: str, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge ``df`` into the table, using ``combine`` to reduce new and matching stored rows to one per key."""
        if label in self:
            return
        expected_rows = df.count() if len(self.keys) == 1 else 0
        if self.exists:
            df = df.union(self.lookup(df.select(*self.keys)).select(*df.columns))
        self.upsert(label, combine(df), expected_rows)

    def _current(self, folders: Sequence[_Folder]) -> DataFrame:
        versions = self._scan(folders)
        if len(folders) == 1:
            return versions
        # Keys are unique within each folder, so sorting whole files before the shuffle would gain nothing.
        return self._newest(
            sized_shuffle(
                versions, self.keys, 0 if self._is_small(folders) else versions.count()
            )
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        return first_per_key(versions, self.keys, f"{_SEQUENCE} DESC")
