"""Deduplicate long substrings (Lee et al., 2022) using log-structured suffix arrays (Bentley and Saxe, 1980).

Each batch of documents gets a suffix array: a table of suffixes in byte order, bucketed so that no task holds the whole
array. It is matched against each existing level with a sort-merge join that needs no shuffle or sort, and is then added
as a new level. Levels of similar size are merged, so there are O(log n) levels and each suffix is rewritten O(log n)
times.

The arrays are sparse (Grabowski and Raniszewski, 2015). For each window of `length` bytes, one suffix (the minimizer)
is selected by content hash, so identical windows select suffixes with the same prefix, and adjacent windows usually
share a suffix. With the defaults, this indexes one position in 35 without missing any duplicates. Suffixes are sorted
by their first `depth` bytes; when these prefixes match, the surrounding windows are compared byte for byte.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    lag,
    lead,
    lit,
    percentile_approx,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from boxframe import paths
from boxframe.llm.frames import (
    DOC_KEY,
    arrow_schema,
    with_doc_key,
    map_slices,
    get_shuffle_partitions,
    text_column,
)
from boxframe.llm.stored import ReopenedTable, StoredTable
from boxframe.llm.suffixes import (
    COMMON,
    FIRST,
    REPEAT,
    cut_repeats,
    repeated_windows,
    sample_suffixes,
)
from boxframe.scale.joins import broadcast_if_small
from boxframe.scale.tasks import map_sorted_groups
from boxframe.sources.tables import empty_table
from boxframe.streaming.tables import AppendTable

_SORT_KEY = ["prefix", "salt"]
# A suffix represents `windows` consecutive windows, starting at byte offset `start` of its document.
_LOCATION_COLUMNS = [*DOC_KEY, "start", "windows"]
_RUNS_SCHEMA = "doc_id bigint, digest int, start int, windows int"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start int, end int>>, kept binary"

# A level is merged with the next newer level once it is at most this many times that level's size.
_MERGE_RATIO = 1.5
# Duplicate suffixes within a batch of this size are detected map-side, before the shuffle.
_SAMPLING_BATCH_BYTES = 16 << 20
_REMOVAL_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class Level:
    """A suffix array and its distinct suffix count."""

    table: StoredTable | ReopenedTable
    size: int


class SuffixIndex:
    """An incremental index holding a corpus's suffix arrays and the matches found so far.

    If `folder` is set, the index is persisted there, and a later session resumes from the last completed batch.
    Size `buckets` (default: the session's shuffle partitions) for the expected final corpus. To limit skew, a prefix
    shared by more than `common_windows` windows is split by window and pre-aggregated, so no task gets all its rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        length: int = 100,
        depth: int = 32,
        buckets: int = 0,
        common_windows: int = 400_000,
        folder: str | None = None,
    ) -> None:
        if not 8 <= depth <= length:
            raise ValueError("depth must be from 8 to length")
        self.length = length
        self.depth = depth
        self.common_windows = common_windows
        self.levels: list[Level] = []
        self._spark = spark
        self._buckets = buckets or get_shuffle_partitions(spark)
        self._matches: list[StoredTable | ReopenedTable] = []
        self._folder = folder and paths.qualify_path(spark, folder)
        self._versions = folder and AppendTable(
            paths.join(self._folder, "versions"), "contents string"
        )
        if folder and (version_ids := self._versions.batch_ids(spark)):
            self._restore(
                json.loads(
                    self._versions.read_batches(spark, version_ids[-1:])
                    .first()
                    .contents
                )
            )

    def add(self, docs: DataFrame) -> None:
        """Run any pending merges, then index a batch and record matches within it and against all earlier batches."""
        self.merge_levels()
        new_table = StoredTable(
            self._suffix_array(docs), "suffixes", _SORT_KEY, self._buckets, self._folder
        )
        match_dfs = [
            new_table.rows.filter("repeated").select("prefix", *_LOCATION_COLUMNS)
        ]
        match_dfs += [
            merge_scan(new_table.rows, level.table.rows) for level in self.levels
        ]
        matches_df = _union(match_dfs).withColumn("prefix", xxhash64("prefix"))
        self._matches.append(StoredTable(matches_df, "matches", root=self._folder))
        self.levels.append(Level(new_table, new_table.rows.filter("head").count()))
        self._save()

    def merge_levels(self) -> None:
        """Compact the index by repeatedly merging the two newest levels while they are of similar size."""
        while (
            len(self.levels) > 1
            and self.levels[-2].size <= _MERGE_RATIO * self.levels[-1].size
        ):
            older, newer = (level.table for level in self.levels[-2:])
            merged = StoredTable(
                merge_arrays(newer.rows, older.rows),
                "suffixes",
                _SORT_KEY,
                self._buckets,
                self._folder,
            )
            self.levels[-2:] = [Level(merged, merged.rows.count())]
            self._save()
            older.discard()
            newer.discard()

    def remove_repeats(
        self, docs: DataFrame, corpus: DataFrame | None = None
    ) -> DataFrame:
        """Remove duplicate substrings from indexed documents. See `remove_repeated_passages` for the output columns.

        By default, `docs` must hold every document added so far. To process a subset, such as the latest batch, pass
        it as `docs` and the full set as `corpus`; only matches relevant to the subset are then verified. The result
        remains valid after the index is discarded.
        """
        empty_df = empty_table(self._spark, f"prefix bigint, {_RUNS_SCHEMA}")
        matches_df = _union([empty_df, *(table.rows for table in self._matches)])
        if corpus is not None:
            doc_prefixes_df = (
                matches_df.join(_encode_documents(docs), DOC_KEY, "left_semi")
                .select("prefix")
                .distinct()
            )
            matches_df = matches_df.join(
                broadcast_if_small(doc_prefixes_df), "prefix", "left_semi"
            )
        passages = StoredTable(
            self._passages(matches_df, docs if corpus is None else corpus), "passages"
        )
        runs = collect_set(struct("start", "windows", "kind")).alias("runs")
        verified = StoredTable(
            self._verify(passages.rows).groupBy(*DOC_KEY).agg(runs), "repeats"
        )
        passages.discard()
        annotated_df = (
            _encode_documents(docs)
            .join(verified.rows.hint("shuffle_hash"), DOC_KEY, "left")
            .select("doc_id", "text", "runs")
        )
        return map_slices(
            annotated_df,
            functools.partial(cut_repeats, length=self.length),
            _RESULT_SCHEMA,
            _REMOVAL_BATCH_BYTES,
        )

    def discard(self, keep_matches: bool = False) -> None:
        """Clear the index and delete the tables written by this instance.

        Set `keep_matches` to retain the match tables, which are all `remove_repeats` needs after the last batch.
        """
        tables, self.levels = [level.table for level in self.levels], []
        if not keep_matches:
            tables, self._matches = tables + self._matches, []
        self._save()
        for table in tables:
            table.discard()

    def _save(self) -> None:
        """Write the next manifest version. A table is committed only once a fully written manifest references it."""
        if self._versions:
            manifest = {
                "layout": [self.length, self.depth, self._buckets],
                "levels": [[level.table.folder, level.size] for level in self.levels],
                "matches": [table.folder for table in self._matches],
            }
            manifest_df = self._spark.sql(
                "SELECT :contents AS contents", {"contents": json.dumps(manifest)}
            )
            self._versions.append(
                manifest_df, len(self._versions.batch_ids(self._spark))
            )

    def _restore(self, manifest: dict) -> None:
        length, depth, self._buckets = manifest["layout"]
        if (length, depth) != (self.length, self.depth):
            raise ValueError(
                f"The index in {self._folder} was built with length {length} and depth {depth}"
            )
        for folder, size in manifest["levels"]:
            self.levels.append(
                Level(
                    ReopenedTable(self._spark, folder, _SORT_KEY, self._buckets), size
                )
            )
        self._matches = [
            ReopenedTable(self._spark, folder) for folder in manifest["matches"]
        ]

    def _suffix_array(self, docs: DataFrame) -> DataFrame:
        suffixes_df = map_slices(
            _encode_documents(docs),
            functools.partial(sample_suffixes, length=self.length, depth=self.depth),
            f"prefix binary, salt int, {_RUNS_SCHEMA}, repeated boolean",
            _SAMPLING_BATCH_BYTES,
        )
        return _mark_duplicates(suffixes_df.repartition(self._buckets, *_SORT_KEY))

    def _passages(self, matches_df: DataFrame, corpus: DataFrame) -> DataFrame:
        """Extract the bytes covered by each matched suffix's windows."""
        locations_df = matches_df.groupBy(*DOC_KEY).agg(
            collect_set(struct("start", "windows", "prefix")).alias("places")
        )
        joined_df = _encode_documents(corpus).join(
            locations_df.hint("shuffle_hash"), DOC_KEY
        )
        exploded_df = joined_df.select(*DOC_KEY, "text", inline(sort_array("places")))
        passage = expr(f"substring(text, start + 1, windows + {self.length - 1})")
        return exploded_df.select(
            "prefix", *_LOCATION_COLUMNS, passage.alias("passage")
        )

    def _verify(self, passages_df: DataFrame) -> DataFrame:
        """Label runs of windows by `kind`. Identical windows share a prefix, so prefixes are verified independently."""
        window_counts_df = passages_df.groupBy("prefix").agg(
            F.sum("windows").alias("total")
        )
        hot_prefixes_df = broadcast_if_small(
            window_counts_df.filter(col("total") > self.common_windows).select("prefix")
        )
        non_skewed_df, skewed_df = (
            passages_df.join(hot_prefixes_df, "prefix", how)
            for how in ("left_anti", "left_semi")
        )
        find_duplicates = functools.partial(
            repeated_windows, length=self.length, schema=arrow_schema(_RUNS_SCHEMA)
        )
        first_occurrences_df = (
            skewed_df.groupBy("passage", "windows")
            .agg(F.min(struct(*DOC_KEY, "start")).alias("at"))
            .select(
                "passage", "at.*", expr("explode(sequence(0, windows - 1)) AS shift")
            )
            .groupBy(expr(f"substring(passage, shift + 1, {self.length})"))
            .agg(
                expr(
                    "min(struct(doc_id, digest, start + shift AS start, 1 AS windows)) AS at"
                )
            )
            .select("at.*")
        )
        runs_by_kind = {
            REPEAT: map_sorted_groups(
                non_skewed_df,
                ["prefix"],
                _LOCATION_COLUMNS,
                find_duplicates,
                _RUNS_SCHEMA,
            ),
            COMMON: skewed_df.select(*_LOCATION_COLUMNS),
            FIRST: first_occurrences_df,
        }
        return _union(
            runs_df.withColumn("kind", lit(kind))
            for kind, runs_df in runs_by_kind.items()
        )


def remove_repeated_passages(
    docs: DataFrame, length: int = 100, batches: int = 4, **options: int
) -> DataFrame:
    """Deduplicate substrings, returning `doc_id`, `n_bytes`, removed byte `spans` (0-based, half-open) and `kept`.

    A byte is removed if it lies in a substring of `length` bytes that also occurs earlier, either in a document with a
    smaller id or at a lower offset in the same one. Substrings are compared on the original input and never cross
    documents. Removal may split a multi-byte character; use `make_valid_utf8(string(kept))` to decode the remaining
    bytes. Documents are added in `batches` id ranges to a `SuffixIndex` configured with `options`. The number of
    batches doesn't affect the result.

    Null text is treated as empty. Rows with the same id and text count as one document, but each gets an output row.
    Different texts with the same id are ordered by hash, and a null id gets a surrogate from `frames.with_doc_key`.
    """
    index = SuffixIndex(
        docs.sparkSession, length, **{"depth": min(32, length), **options}
    )
    for batch_df in _split_by_id_range(docs, batches):
        index.add(batch_df)
    index.discard(keep_matches=True)
    result_df = index.remove_repeats(docs)
    index.discard()
    return result_df


def merge_scan(new: DataFrame, level: DataFrame) -> DataFrame:
    """Return both locations of each prefix the two suffix arrays share. Each side has one `head` row per prefix."""
    return _bucketed_join(new, level, "inner").select(
        "prefix", inline(array("new", "old"))
    )


def merge_arrays(new: DataFrame, level: DataFrame) -> DataFrame:
    """Merge two suffix arrays, keeping one location per shared prefix since `merge_scan` already recorded both."""
    merged_df = _bucketed_join(new, level, "full").withColumn(
        "place", coalesce("old", "new")
    )
    return merged_df.selectExpr(*_SORT_KEY, "place.*", "true AS head")


def _bucketed_join(new: DataFrame, level: DataFrame, how: str) -> DataFrame:
    """Sort-merge join two suffix arrays. They are bucketed and sorted identically, so neither side is shuffled."""
    new, level = (
        suffixes_df.filter("head").select(
            *_SORT_KEY, struct(*_LOCATION_COLUMNS).alias(side)
        )
        for side, suffixes_df in (("new", new), ("old", level))
    )
    return new.hint("merge").join(level, _SORT_KEY, how)


def _split_by_id_range(docs: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Yield disjoint batches of similar size. The filters are pushed down, so a table sorted by id is read once."""
    quantiles = [i / batches for i in range(1, batches)]
    bounds = (
        docs.select(percentile_approx(col("doc_id").cast("bigint"), quantiles)).first()[
            0
        ]
        if quantiles
        else None
    )
    for bound in sorted(set(bounds or ())):
        yield docs.filter(col("doc_id") <= bound)
        docs = docs.filter((col("doc_id") > bound) | col("doc_id").isNull())
    yield docs


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.union, dfs)


def _encode_documents(docs: DataFrame) -> DataFrame:
    """Add the document key and cast text to binary. Every suffix stores the digest, so keep only its top 24 bits."""
    encoded_df = with_doc_key(
        docs, coalesce(text_column(), lit("")).cast("binary").alias("text")
    )
    return encoded_df.withColumn("digest", shiftright("digest", 40).cast("int"))


def _mark_duplicates(suffixes_df: DataFrame) -> DataFrame:
    """Sort suffixes, flag adjacent duplicates as `repeated`, and flag one row per prefix as `head`."""
    window_spec = Window.partitionBy(*_SORT_KEY).orderBy(*DOC_KEY, "start")
    is_first = lag("start").over(window_spec).isNull()
    has_next = lead("start").over(window_spec).isNotNull()
    return suffixes_df.withColumns(
        {
            "repeated": col("repeated") | ~is_first | has_next,
            "head": is_first & (col("salt") == 0),
        }
    )
