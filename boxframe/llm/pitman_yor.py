"""Score documents with a hierarchical Pitman-Yor bigram language model (Teh, 2006).

In the Chinese restaurant process representation, each context word has a restaurant whose customers are the tokens
that follow it. Each table contributes one customer to a shared root restaurant, whose base distribution is uniform
over the vocabulary plus one unknown word. A blocked Gibbs sampler alternates between the two levels, and a token's
probability is its predictive probability averaged over several samples.

Counts are not pruned and nothing is broadcast. Words and bigrams are represented and sharded by 64-bit hashes, so even
the most frequent context does not cause skew. Each text chunk deduplicates its words and bigrams before the shuffle.
Only bigrams that occur at least twice have more than one possible table count, so only those are resampled.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    expr,
    inline,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from boxframe.llm import restaurants
from boxframe.llm.frames import (
    arrow_schema,
    map_slices,
    get_shuffle_partitions,
    text_column,
)
from boxframe.llm.messages import OUTBOX_TYPE, Route, deliver
from boxframe.llm.restaurants import HierarchyConfig, Prior, RootState
from boxframe.llm.stored import StoredTable
from boxframe.sources.tables import empty_table

_OUTBOX_SCHEMA = f"outbox {OUTBOX_TYPE}"
_PAIRS_SCHEMA = f"singles binary, repeated binary, dishes binary, totals {OUTBOX_TYPE}, outbox {OUTBOX_TYPE}"
_WORDS_SCHEMA = "words binary, n_tokens bigint, n_words bigint"
_ROOT_SCHEMA = (
    f"root binary, outbox {OUTBOX_TYPE}, customers bigint, tables bigint, mass bigint"
)
_CONTEXTS_SCHEMA = f"tables binary, outbox {OUTBOX_TYPE}"
_SCORES_SCHEMA = "doc_id array<bigint>, n_tokens array<bigint>, n_known array<bigint>, base_score array<double>, score array<double>"


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted model: sharded counts and retained Gibbs samples, plus the root restaurant's totals for each sample."""

    table: StoredTable
    hierarchy: HierarchyConfig
    roots: tuple[RootState, ...]

    def score(
        self, docs: DataFrame, chunk_bytes: int = 8 << 20, num_passes: int = 2
    ) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each row.

        `score` is the text's log10 probability, and `base_score` is the same under a unigram model with add-0.5
        smoothing. `n_known` counts in-vocabulary tokens. Null text is treated as empty and has only the end token.
        Rows are scored independently, even with null or duplicate ids. A model trained on no documents has only the
        unknown word, so every score is 0. Chunks are scored in `num_passes` passes, so that only one pass's shuffle
        files are on disk at a time.
        """
        texts = docs.select(col("doc_id").cast("bigint"), text_column().alias("text"))
        encoded = map_slices(
            texts,
            restaurants.encode,
            "doc_id array<bigint>, payload binary",
            chunk_bytes,
        )
        chunks = StoredTable(encoded.withColumn("shard", _uniform_row_id()), "tokens")
        score_dfs = []
        score_chunk = partial(self.hierarchy.score, self.roots)
        for pass_index in range(num_passes):
            pass_chunks = chunks.rows.filter(
                shiftright("shard", 32) % num_passes == pass_index
            )
            score_dfs.append(
                StoredTable(
                    deliver(
                        pass_chunks,
                        self._look_up(pass_chunks),
                        score_chunk,
                        _SCORES_SCHEMA,
                    ),
                    "scores",
                ).rows
            )
        chunks.discard()
        scored = functools.reduce(DataFrame.union, score_dfs)
        doc_scores = scored.select(inline(arrays_zip(*scored.drop("shard").columns)))
        return doc_scores.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))

    def _look_up(self, chunks: DataFrame) -> DataFrame:
        """Return message blocks with the model's statistics for each chunk's words and bigrams."""
        num_chunks = chunks.count()
        num_shards = self.hierarchy.route.targets
        fan_out = self.hierarchy.route.fan_out
        # Replicate the model when the input is much larger than the training corpus, to limit requests per shard.
        model_df = self.table.rows
        num_replicas = max(1, round(num_chunks / num_shards / 1.5))
        if num_replicas > 1:
            model_df = model_df.withColumn(
                "shard",
                expr(
                    f"explode(sequence(shard, {num_replicas * num_shards - 1}, {num_shards}))"
                ),
            )
        request_route = Route(num_chunks, num_replicas * num_shards, fan_out)
        response_route = Route(num_replicas * num_shards, num_chunks, fan_out)
        schema = arrow_schema(_OUTBOX_SCHEMA)

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for sender, payload in zip(*batch.columns):
                    yield pa.record_batch(
                        [
                            [
                                restaurants.build_lookup_requests(
                                    request_route,
                                    num_shards,
                                    sender.as_py(),
                                    payload.as_py(),
                                )
                            ]
                        ],
                        schema,
                    )

        requests = request_route.carry(
            chunks.select("shard", "payload").mapInArrow(build_requests, _OUTBOX_SCHEMA)
        )
        return response_route.carry(
            deliver(
                model_df,
                requests,
                partial(restaurants.answer, response_route, len(self.roots)),
                _OUTBOX_SCHEMA,
            )
        )


def fit_pitman_yor(
    docs: DataFrame,
    context_prior: Prior = Prior(0.85, 10.0),
    root_prior: Prior = Prior(0.7, 10.0),
    burn_in: int = 2,
    samples: int = 3,
    seed: int = 42,
    shard_bytes: int = 8 << 20,
    fan_out: int = 512,
) -> PitmanYorModel:
    """Fit the model on all tokens, running `burn_in` Gibbs sweeps followed by `samples` retained sweeps.

    Tokenization lowercases A-Z, splits on ASCII whitespace and appends an end token. Null text is treated as empty,
    and rows are not deduplicated. The chain starts with one table per dish, which is equivalent to Kneser-Ney
    smoothing and close to equilibrium, so a few sweeps suffice. One shard is created per `shard_bytes` of text. The
    result depends on `seed` and the number of shards, but not on row order, input partitioning or the `fan_out` of
    `messages.Route`.
    """
    if samples < 1 or burn_in < 0:
        raise ValueError(
            "There must be at least one sample, and burn_in can't be negative"
        )
    spark = docs.sparkSession
    texts = docs.select(text_column().alias("text"))
    num_shards = max(
        1,
        math.ceil(
            (texts.select(F.sum(octet_length("text"))).first()[0] or 0) / shard_bytes
        ),
    )
    route = Route(num_shards, num_shards, fan_out)
    empty_state = empty_table(spark, "shard bigint")
    keyed_texts = texts.withColumn("sender", _uniform_row_id())
    partial_counts = route.carry(
        map_slices(
            keyed_texts,
            partial(restaurants.count_pairs, route),
            _OUTBOX_SCHEMA,
            shard_bytes,
        )
    )
    bigrams = StoredTable(
        deliver(
            empty_state,
            partial_counts,
            partial(restaurants.merge_pairs, route),
            _PAIRS_SCHEMA,
        ),
        "pairs",
    )
    words = StoredTable(
        deliver(
            empty_state,
            route.carry(bigrams.rows, "totals"),
            restaurants.merge_words,
            _WORDS_SCHEMA,
        ),
        "words",
    )
    hierarchy = HierarchyConfig(
        route,
        *_sum_columns(words, "n_tokens", "n_words"),
        context_prior,
        root_prior,
        seed,
    )

    model_parts = [_part(bigrams, "repeated"), _part(words, "words")]
    sweep_tables = []
    root_samples = []
    context_table = bigrams
    root_state = RootState(0, hierarchy.vocabulary_size, 0)
    for sweep in range(burn_in + samples + 1):
        resample = partial(hierarchy.seat_root, sweep, root_state)
        root_table = StoredTable(
            deliver(
                words.rows, route.carry(context_table.rows), resample, _ROOT_SCHEMA
            ),
            "seating",
        )
        root_state = RootState(*_sum_columns(root_table, *RootState._fields))
        if sweep > burn_in:
            model_parts += [
                _part(context_table, "tables", len(root_samples)),
                _part(root_table, "root", len(root_samples)),
            ]
            root_samples.append(root_state)
        else:
            while sweep_tables:
                sweep_tables.pop().discard()
        sweep_tables.append(root_table)
        if len(root_samples) < samples:
            dishes = bigrams.rows.select("shard", "dishes")
            resample = partial(hierarchy.seat_contexts, sweep, root_state)
            context_table = StoredTable(
                deliver(
                    dishes, route.carry(root_table.rows), resample, _CONTEXTS_SCHEMA
                ),
                "seating",
            )
            sweep_tables.append(context_table)

    model_df = functools.reduce(DataFrame.union, model_parts).repartition(
        get_shuffle_partitions(spark), "shard"
    )
    # Singleton bigrams make up most of the model, so write them to their buckets without a shuffle.
    model_table = StoredTable(
        model_df.union(_part(bigrams, "singles")), "language_model", ["shard"]
    )
    for intermediate in (bigrams, words, *sweep_tables):
        intermediate.discard()
    return PitmanYorModel(model_table, hierarchy, tuple(root_samples))


def _uniform_row_id() -> Column:
    """Return a non-negative row id that is uniformly distributed under any modulus."""
    return shiftrightunsigned(xxhash64(monotonically_increasing_id()), 1)


def _sum_columns(table: StoredTable, *columns: str) -> list[int]:
    return [total or 0 for total in table.rows.select(*map(F.sum, columns)).first()]


def _part(table: StoredTable, column: str, sample_index: int = 0) -> DataFrame:
    return table.rows.selectExpr(
        "shard",
        f"'{column}' AS part",
        f"{sample_index} AS sample",
        f"{column} AS payload",
    )
