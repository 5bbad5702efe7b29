"""Per-shard and per-chunk steps of `pitman_yor`: counting, Gibbs sampling, lookup and scoring."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.random import default_rng

from boxframe.llm.arrays import combine_hashes, distinct_hashes, sizes_to_offsets
from boxframe.llm.frames import Columns, text_slices
from boxframe.llm.messages import Arrays, Inbox, Route, pack, hash_to_shard, unpack
from boxframe.llm.seating import sample_new_table_weights, sample_table_counts
from boxframe.llm.words import split_words

# Appended to each text, and also used as the context of its first token.
_END_TOKEN = np.uint64(0)
# Fixed-point unit for summing the root's unnormalised probabilities, so the total is independent of summation order.
_MASS_UNIT = 1e-3
_EMPTY_REPORTS = dict.fromkeys(
    ("sender", "keys", "as_context", "as_dish"), np.empty(0, np.int64)
)


@dataclass(frozen=True)
class Prior:
    """Pitman-Yor hyperparameters for one level of the hierarchy: a discount in (0, 1) and a positive strength."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must be between 0 and 1, and the strength above 0"
            )

    def predict(
        self, dish_counts: Sequence, totals: Sequence, parent_prob: np.ndarray | float
    ) -> np.ndarray:
        """Return a dish's predictive probability from its `(customers, tables)` counts and the restaurant's totals."""
        discounted_count = dish_counts[0] - self.discount * dish_counts[1]
        return (
            discounted_count + (self.strength + self.discount * totals[1]) * parent_prob
        ) / (self.strength + totals[0])


class RootState(NamedTuple):
    """Root restaurant totals for one Gibbs sample. `mass` normalises the sampled root distribution."""

    customers: int
    tables: int
    mass: int


@dataclass(frozen=True)
class HierarchyConfig:
    """Model settings shared by all tasks. RNGs depend only on seed, sweep and shard, so retries are deterministic."""

    route: Route
    train_tokens: int
    vocabulary_size: int
    context_prior: Prior
    root_prior: Prior
    seed: int

    def seat_root(
        self, sweep: int, root: RootState, shard: int, state: list[dict], inbox: Inbox
    ) -> dict:
        """Resample a root shard given the context table counts, and draw the weights for the next context step."""
        words = unpack(state[0]["words"])
        rng = default_rng([self.seed, sweep, 1, shard])
        reports = inbox.get("tables", _EMPTY_REPORTS)
        indices = np.searchsorted(words["keys"], reports["keys"])
        num_words = len(words["keys"])
        context_tables, customers = (
            words[name] + _sum_by_index(indices, reports[name], num_words)
            for name in ("as_context", "as_dish")
        )

        root_prior = self.root_prior
        context_prior = self.context_prior
        new_table_weights = sample_new_table_weights(
            root.tables,
            root_prior.discount,
            root_prior.strength,
            default_rng([self.seed, sweep, 2]),
        )
        weights = np.full(
            len(customers), new_table_weights / (self.vocabulary_size + 1)
        )
        tables = sample_table_counts(customers, weights, root_prior.discount, rng)
        # Given the table counts, the root distribution is Dirichlet: draw gamma variates and normalise them later.
        mass = rng.gamma(customers - root_prior.discount * tables).astype(np.float32)
        new_table_weights = sample_new_table_weights(
            context_tables, context_prior.discount, context_prior.strength, rng
        ).astype(np.float32)
        draws = {"openness": new_table_weights[indices], "mass": mass[indices]}
        return {
            "root": pack(
                context_tables=context_tables, customers=customers, tables=tables
            ),
            "outbox": self.route.outbox("drawn", shard, reports["sender"], **draws),
            "customers": int(customers.sum()),
            "tables": int(tables.sum()),
            "mass": math.ceil(mass.sum(dtype=float) / _MASS_UNIT),
        }

    def seat_contexts(
        self, sweep: int, root: RootState, shard: int, state: list[dict], inbox: Inbox
    ) -> dict:
        """Resample a bigram shard given the root distribution, and report each bigram's table count minus one."""
        dishes = unpack(state[0]["dishes"])
        rng = default_rng([self.seed, sweep, 3, shard])
        if not inbox:
            return {"tables": pack(tables=dishes["counts"]), "outbox": []}
        # Approximate the mass of the root's unoccupied tables by its mean, distributed uniformly.
        unoccupied_mass = (
            self.root_prior.strength + self.root_prior.discount * root.tables
        )
        mass = inbox["drawn"]["mass"].astype(float) + unoccupied_mass / (
            self.vocabulary_size + 1
        )
        parent_probs = mass / (root.mass * _MASS_UNIT + unoccupied_mass)
        weights = (
            inbox["drawn"]["openness"][dishes["context"]] * parent_probs[dishes["word"]]
        )
        tables = sample_table_counts(
            dishes["counts"], weights, self.context_prior.discount, rng
        )
        return {
            "tables": pack(tables=tables),
            "outbox": _build_table_count_reports(self.route, shard, dishes, tables - 1),
        }

    def score(
        self, roots: Sequence[RootState], shard: int, state: list[dict], inbox: Inbox
    ) -> dict:
        """Score a chunk's texts using the lookup responses for its words and bigrams."""
        chunk = unpack(state[0]["payload"])
        word_ids = chunk["places"]
        context_ids = np.roll(chunk["places"], 1)
        bigram_ids = distinct_hashes(
            combine_hashes(chunk["keys"][context_ids], chunk["keys"][word_ids])
        )[2]
        word_stats = inbox["words"]["values"].T
        capped_counts = inbox["seen"]["times"]

        def get_bigram_stat(column: int) -> np.ndarray:
            # A singleton bigram has a customer count and a table count of 1.
            values = capped_counts.astype(float)
            if "repeated" in inbox:
                values[capped_counts > 1] = inbox["repeated"]["values"][:, column]
            return values[bigram_ids]

        # Every token has exactly one successor, so a word's count is also its restaurant's customer count.
        word_counts = word_stats[0].copy()
        bigram_counts = get_bigram_stat(0)
        prob_sum = np.zeros(len(word_ids))
        for sample, root in enumerate(roots):
            context_tables, customers, tables = word_stats[
                1 + 3 * sample : 4 + 3 * sample
            ].copy()
            parent_probs = self.root_prior.predict(
                (customers, tables), root, 1 / (self.vocabulary_size + 1)
            )
            context_totals = word_counts[context_ids], context_tables[context_ids]
            prob_sum += self.context_prior.predict(
                (bigram_counts, get_bigram_stat(1 + sample)),
                context_totals,
                parent_probs[word_ids],
            )

        unigram_log_probs = np.log10(
            (word_counts + 0.5) / (self.train_tokens + 0.5 * (self.vocabulary_size + 1))
        )
        starts = sizes_to_offsets(chunk["sizes"])[:-1]
        return {
            "doc_id": state[0]["doc_id"],
            "n_tokens": chunk["sizes"],
            "n_known": np.add.reduceat(
                word_counts[word_ids] > 0, starts, dtype=np.int64
            ),
            "base_score": np.add.reduceat(unigram_log_probs[word_ids], starts),
            "score": np.add.reduceat(np.log10(prob_sum / len(roots)), starts),
        }


def count_pairs(route: Route, docs: pa.RecordBatch) -> Columns:
    """Count a chunk's bigrams and return an outbox that routes the partial counts by bigram hash."""
    tokens, _ = _tokenize(docs["text"])
    keys, unique_indices, inverse = distinct_hashes(
        combine_hashes(np.roll(tokens, 1), tokens)
    )
    partial_counts = {
        "pairs": np.column_stack([tokens[unique_indices - 1], tokens[unique_indices]]),
        "counts": np.bincount(inverse),
    }
    return {
        "outbox": [
            route.outbox(
                "counted",
                docs["sender"][0].as_py(),
                hash_to_shard(keys, route.targets),
                **partial_counts,
            )
        ]
    }


def merge_pairs(route: Route, shard: int, state: list[dict], inbox: Inbox) -> dict:
    """Aggregate a shard's bigram counts and build the initial reports for the word shards, with one table per dish."""
    keys, unique_indices, inverse = distinct_hashes(
        combine_hashes(*inbox["counted"]["pairs"].T)
    )
    bigrams = inbox["counted"]["pairs"][unique_indices]
    counts = _sum_by_index(inverse, inbox["counted"]["counts"], len(keys))
    all_dishes = _build_dishes(bigrams, counts)
    is_repeated = counts > 1
    repeated_dishes = _build_dishes(bigrams[is_repeated], counts[is_repeated])
    word_counts = _sum_by_index(all_dishes["word"], counts, len(all_dishes["keys"]))
    return {
        "singles": pack(keys=keys[~is_repeated]),
        "repeated": pack(keys=keys[is_repeated], counts=counts[is_repeated]),
        "dishes": pack(**repeated_dishes),
        "totals": _build_table_count_reports(
            route, shard, all_dishes, np.ones_like(counts), counts=word_counts
        ),
        "outbox": _build_table_count_reports(
            route, shard, repeated_dishes, np.zeros_like(counts[is_repeated])
        ),
    }


def merge_words(shard: int, state: list[dict], inbox: Inbox) -> dict:
    """Aggregate a shard's word counts and each word's number of distinct successors and contexts."""
    keys, _, inverse = distinct_hashes(inbox["tables"]["keys"])
    sums = {
        name: _sum_by_index(inverse, inbox["tables"][name], len(keys))
        for name in ("counts", "as_context", "as_dish")
    }
    return {
        "words": pack(keys=keys, **sums),
        "n_tokens": int(sums["counts"].sum()),
        "n_words": len(keys),
    }


def encode(docs: pa.RecordBatch) -> Columns:
    """Dictionary-encode a chunk of texts as one row of distinct word hashes and per-token indices."""
    tokens, sizes = _tokenize(docs["text"])
    keys, _, inverse = distinct_hashes(tokens)
    return {
        "doc_id": [docs["doc_id"].to_pylist()],
        "payload": [pack(keys=keys, places=inverse, sizes=sizes)],
    }


def build_lookup_requests(
    route: Route, num_shards: int, sender: int, payload: bytes
) -> list[dict]:
    """Build lookup requests for a chunk's distinct words and bigrams, load-balanced over model replicas by sender."""
    chunk = unpack(payload)
    replica_offset = sender % (route.targets // num_shards) * num_shards
    tokens = chunk["keys"][chunk["places"]]
    keys_by_topic = {
        "words": chunk["keys"],
        "pairs": distinct_hashes(combine_hashes(np.roll(tokens, 1), tokens))[0],
    }
    return [
        block
        for topic, keys in keys_by_topic.items()
        for block in route.outbox(
            topic, sender, replica_offset + hash_to_shard(keys, num_shards), keys=keys
        )
    ]


def answer(
    route: Route, samples: int, shard: int, state: list[dict], inbox: Inbox
) -> dict:
    """Respond to lookup requests with each word's or bigram's count, followed by its per-sample statistics."""
    parts = {(row["part"], row["sample"]): unpack(row["payload"]) for row in state}
    outbox = []

    def find_keys(keys: np.ndarray, part: str) -> tuple[np.ndarray, np.ndarray]:
        stored_keys = parts[part, 0]["keys"] if (part, 0) in parts else keys[:0]
        indices = np.searchsorted(stored_keys, keys)
        found = (
            stored_keys.take(indices, mode="clip") == keys
            if len(stored_keys)
            else np.zeros(len(keys), dtype=bool)
        )
        return found, indices[found]

    def build_stats(count_part: str, sample_part: str, *names: str) -> np.ndarray:
        sample_columns = (
            parts[sample_part, sample][name]
            for sample in range(samples)
            for name in names
        )
        stats = np.column_stack([parts[count_part, 0]["counts"], *sample_columns])
        return stats.astype(np.uint32) if stats.max() < 2**32 else stats

    if requests := inbox.get("words"):
        found, indices = find_keys(requests["keys"], "words")
        stats = (
            build_stats("words", "root", "context_tables", "customers", "tables")
            if found.any()
            else np.uint8([[0]])
        )
        values = np.zeros((len(found), 1 + 3 * samples), stats.dtype)
        values[found] = stats[indices]
        outbox += route.outbox("words", shard, requests["sender"], values=values)
    if requests := inbox.get("pairs"):
        found, indices = find_keys(requests["keys"], "repeated")
        capped_counts = find_keys(requests["keys"], "singles")[0] + np.uint8(2) * found
        outbox += route.outbox("seen", shard, requests["sender"], times=capped_counts)
        if found.any():
            values = build_stats("repeated", "tables", "tables")[indices]
            outbox += route.outbox(
                "repeated", shard, requests["sender"][found], values=values
            )
    return {"outbox": outbox}


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes, where each token's context precedes it, and the token count per text."""
    tokens, sizes = [], []
    for text_slice in text_slices(texts):
        words = split_words(texts[text_slice])
        tokens.append(np.insert(words.hashes, words.firsts + words.sizes, _END_TOKEN))
        sizes.append(words.sizes + 1)
    return np.concatenate(tokens), np.concatenate(sizes)


def _build_dishes(bigrams: np.ndarray, counts: np.ndarray) -> Arrays:
    """Return bigram counts with each context and word encoded as an index into the sorted `keys`."""
    keys, _, inverse = distinct_hashes(bigrams.ravel())
    return {
        "keys": keys,
        "context": inverse[0::2],
        "word": inverse[1::2],
        "counts": counts,
    }


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices, values, size).astype(np.int64)


def _build_table_count_reports(
    route: Route,
    shard: int,
    dishes: Arrays,
    tables: np.ndarray,
    **extra_columns: np.ndarray,
) -> list[dict]:
    """Build an outbox that sends each word's table counts, as a context and as a dish, to that word's shard."""
    keys = dishes["keys"]
    as_context, as_dish = (
        _sum_by_index(dishes[role], tables, len(keys)) for role in ("context", "word")
    )
    targets = hash_to_shard(keys, route.targets)
    return route.outbox(
        "tables",
        shard,
        targets,
        keys=keys,
        as_context=as_context,
        as_dish=as_dish,
        **extra_columns,
    )
