"""Text probabilities under a hidden Markov model of words.

Hidden states emit symbols: each of the most frequent words, and the end of a text, is a
symbol of its own, all others share one by the end of their spelling.  Within a shared
symbol a word has its smoothed share of the corpus counts.  Baum-Welch training reads
every training text in each round: tasks run the scaled forward and backward recursions on
windows of the texts, Spark sums the expected counts over all tasks, and the driver
normalises this fixed number of figures.  Scores come from the scaled forward recursion
over the whole text.

Word counts follow the corpus.  The most frequent words, a bounded dictionary, are sent to
every task; counts of all other words, none of them a hot key, are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import mix, text_chunks, word_hashes, word_spans

OWN_SYMBOLS, SHARED_SYMBOLS = 1024, 512
DICTIONARY = 200_000
STATES, ROUNDS, WINDOW = 8, 5, 128
_END = np.uint64(0x656E64)


def tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and shared symbol of every word and of the end after each text; where each text's tokens start."""
    starts, ends, first = word_spans(data, bounds)
    texts = len(bounds) - 1
    begins = first + np.arange(texts + 1)
    hashes, shared = np.full(begins[-1], _END), np.zeros(begins[-1], dtype=np.int64)
    word = np.ones(len(hashes), dtype=bool)
    word[begins[1:] - 1] = False
    hashes[word] = word_hashes(data, starts, ends)
    low = data | np.where((data >= 65) & (data <= 90), 32, 0).astype(np.uint8)
    tail = low[ends - 1].astype(np.uint64) * np.uint64(256) + np.where(ends - starts > 1, low[np.maximum(ends - 2, 0)], 0)
    shared[word] = (mix(tail) % np.uint64(SHARED_SYMBOLS)).astype(np.int64)
    return hashes, shared, begins


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, shared, n = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.argsort(hashes)
        hashes = hashes[order]
        first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        return hashes[first], shared[order][first], np.add.reduceat(n[order], first)

    def rows(found: tuple[np.ndarray, np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for a in range(0, len(found[0]), 50_000):
            hashes, shared, n = (x[a : a + 50_000] for x in found)
            yield pa.record_batch({"word": pa.array(hashes.view(np.int64)), "shared": pa.array(shared), "n": pa.array(n)})

    for batch in batches:
        for _, data, bounds in text_chunks(batch.column("text")):
            hashes, shared, _ = tokens(data, bounds)
            held.append((hashes, shared, np.ones(len(hashes), dtype=np.int64)))
            if sum(len(x[0]) for x in held) > 2_000_000:
                held = [merged()]
                if len(held[0][0]) > 1_000_000:
                    yield from rows(held.pop())
    if held:
        yield from rows(merged())


@dataclass
class Vocabulary:
    """The frequent words, sorted by hash, and the totals of all."""

    words: np.ndarray
    symbols: np.ndarray
    counts: np.ndarray
    shared_sizes: np.ndarray  # occurrences and distinct words of each shared symbol, and one for unseen words
    n_tokens: int
    n_words: int

    def encode(self, hashes: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbol of each token, and its count where the dictionary has it, else -1."""
        if not len(self.words):
            return shared + OWN_SYMBOLS, np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        return np.where(known, self.symbols[at], shared + OWN_SYMBOLS), np.where(known, self.counts[at], -1)


def _encoded(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.log10(np.concatenate([np.ones(OWN_SYMBOLS), vocabulary.shared_sizes]))
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column("text")):
                hashes, shared, begins = tokens(data, bounds)
                symbols, counts = vocabulary.encode(hashes, shared)
                logs = np.log10(np.maximum(counts, 0) + 1)
                rare = counts < 0
                offsets = np.concatenate([[0], np.cumsum(rare)])[begins].astype(np.int32)
                inner = np.where(symbols >= OWN_SYMBOLS, logs, 0) - sizes[symbols]
                ends, coded = begins * 2, symbols.astype("<u2").tobytes()
                yield pa.record_batch(
                    {
                        **{name: batch.column(name).slice(row, len(bounds) - 1) for name in ("row", "doc_id", "train")},
                        "n_tokens": pa.array(np.diff(begins)),
                        "n_found": pa.array(np.add.reduceat((~rare).astype(np.int64), begins[:-1])),
                        "logs": pa.array(np.add.reduceat(logs, begins[:-1])),
                        "inner": pa.array(np.add.reduceat(inner, begins[:-1])),
                        "rare": pa.ListArray.from_arrays(offsets, pa.array(hashes[rare].view(np.int64))),
                        "symbols": pa.array([coded[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary()),
                    }
                )

    return run


@dataclass
class HiddenMarkovModel:
    """Start, transition and emission probabilities; emissions have a row per symbol."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray

    @classmethod
    def initial(cls, shares: np.ndarray, states: int, seed: int = 5) -> HiddenMarkovModel:
        emit = shares[:, None] * np.exp(np.random.default_rng(seed).normal(0, 1, (len(shares), states)))
        step = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return cls(np.full(states, 1 / states), step, emit / emit.sum(axis=0))

    def log10_likelihoods(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Exact log10 probability of each whole sequence by the scaled forward recursion."""
        sizes = np.array([len(s) for s in sequences])
        order = np.argsort(-sizes, kind="stable")
        stream, begins = np.concatenate(sequences), np.concatenate([[0], np.cumsum(sizes)])[:-1][order]
        live = np.searchsorted(-sizes[order], -np.arange(sizes.max()), side="left")
        total, state = np.zeros(len(sequences)), np.tile(self.start, (len(sequences), 1))
        for t, n in enumerate(live):
            state = state[:n] if t == 0 else state[:n] @ self.step
            state = state * self.emit[stream[begins[:n] + t]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty(len(sequences))
        out[order] = total
        return out

    def expected_counts(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Baum-Welch counts of starts, steps and emissions over windows of equal length, a row each."""
        n, length = windows.shape
        seen = self.emit[windows.T]
        forward, scale = np.empty_like(seen), np.empty((length, n, 1))
        state = np.tile(self.start, (n, 1))
        for t in range(length):
            state = (state if t == 0 else state @ self.step) * seen[t]
            scale[t] = state.sum(axis=1, keepdims=True)
            state = state / scale[t]
            forward[t] = state
        steps, backward = np.zeros_like(self.step), np.ones_like(state)
        for t in range(length - 1, 0, -1):
            ahead = backward * seen[t] / scale[t]
            steps += forward[t - 1].T @ ahead
            forward[t] *= backward
            backward = ahead @ self.step.T
        forward[0] *= backward
        held = forward.reshape(-1, len(self.start))
        flat = windows.T.ravel()
        emissions = np.stack([np.bincount(flat, held[:, k], len(self.emit)) for k in range(held.shape[1])], axis=1)
        return forward[0].sum(axis=0), steps * self.step, emissions


def _expected(model: HiddenMarkovModel):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = [np.zeros_like(x) for x in (model.start, model.step, model.emit)]
        waiting: dict[int, list[np.ndarray]] = {}

        def add(length: int) -> None:
            for total, own in zip(sums, model.expected_counts(np.concatenate(waiting.pop(length))), strict=True):
                total += own

        for batch in batches:
            for coded in batch["symbols"]:
                text = np.frombuffer(coded, dtype="<u2")
                whole = len(text) // WINDOW * WINDOW
                for part in (text[:whole].reshape(-1, WINDOW), text[whole:].reshape(1, -1)):
                    if part.size:
                        held = waiting.setdefault(part.shape[1], [])
                        held.append(part)
                        if len(held) >= 512 or len(part) >= 2048:
                            add(part.shape[1])
        for length in list(waiting):
            add(length)
        flat = np.concatenate([x.ravel() for x in sums])
        yield pd.DataFrame({"place": np.arange(len(flat)), "amount": flat})

    return run


def train_hidden_markov_model(coded: DataFrame, shares: np.ndarray, states: int = STATES, rounds: int = ROUNDS) -> HiddenMarkovModel:
    """Baum-Welch over all rows of ``coded`` (``symbols``: 16-bit symbols of a text), ``rounds`` times."""
    model = HiddenMarkovModel.initial(shares, states)
    for _ in range(rounds):
        counted = coded.select("symbols").mapInPandas(_expected(model), "place long, amount double")
        sums = counted.groupBy("place").agg(F.sum("amount").alias("amount")).toPandas().sort_values("place")["amount"].to_numpy()
        if not len(sums):
            break
        start, step, emit = np.split(sums, [states, states + states * states])
        start, step, emit = start + 0.1, step.reshape(states, states) + 0.1, emit.reshape(-1, states) + 0.5 * shares[:, None]
        model = HiddenMarkovModel(start / start.sum(), step / step.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    return model


def score_texts(docs: DataFrame, train: str, states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """``docs`` rows (``doc_id``, ``text``) with their scores; the model learns from rows where the column ``train`` is true.

    ``n_tokens`` counts a text's words and its end, ``n_known`` those that the training texts
    hold, ``train_tokens`` all tokens of those.  ``base_score`` is the log10 probability under
    smoothed word shares, ``score`` that under the hidden Markov model.  A NULL or empty text
    is the end alone.  Without training rows every token is unseen and the states are even.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col(train), F.lit(False)).alias("train"))
    counts = docs.where("train").select("text").mapInArrow(_counted, "word long, shared long, n long")
    counts = counts.groupBy("word").agg(F.first("shared").alias("shared"), F.sum("n").alias("n")).checkpoint()
    frequent = counts.orderBy(F.desc("n"), "word").limit(DICTIONARY).toPandas()
    by_symbol = counts.groupBy("shared").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toPandas()
    own = np.zeros(len(frequent), dtype=bool)
    own[: OWN_SYMBOLS - 1] = True
    end = frequent["word"].to_numpy() == int(_END)
    own |= end
    place = np.where(own, np.where(end, OWN_SYMBOLS - 1, np.cumsum(own & ~end) - 1), frequent["shared"].to_numpy() + OWN_SYMBOLS).astype(np.int64)
    n = frequent["n"].to_numpy(dtype=np.int64)
    sizes = np.zeros((2, SHARED_SYMBOLS))
    sizes[:, by_symbol["shared"].to_numpy(dtype=np.int64)] = by_symbol["n"], by_symbol["words"]
    np.subtract.at(sizes[0], frequent["shared"].to_numpy(dtype=np.int64)[own], n[own])
    np.subtract.at(sizes[1], frequent["shared"].to_numpy(dtype=np.int64)[own], 1)
    words = frequent["word"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(words)
    vocabulary = Vocabulary(words[order], place[order], n[order], sizes.sum(axis=0) + 1, int(by_symbol["n"].sum()), int(by_symbol["words"].sum()))
    shares = np.concatenate([np.bincount(place[own], n[own], OWN_SYMBOLS), sizes[0]]) + 1.0
    shares /= shares.sum()

    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    coded = numbered.mapInArrow(
        _encoded(vocabulary),
        f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, train boolean, n_tokens long, n_found long, logs double, inner double, rare array<long>, symbols binary",
    ).checkpoint()
    model = train_hidden_markov_model(coded.where("train"), shares, states, rounds)

    def likelihoods(symbols: pd.Series) -> pd.Series:
        return pd.Series(model.log10_likelihoods([np.frombuffer(x, dtype="<u2") for x in symbols]) if len(symbols) else [], dtype=float)

    rare = coded.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
    rare = rare.groupBy("row").agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    scored = coded.select("row", "doc_id", "n_tokens", "n_found", "logs", "inner", F.pandas_udf(likelihoods, "double")("symbols").alias("hidden"))
    more = F.coalesce("rare_logs", F.lit(0.0))
    unit = float(np.log10(vocabulary.n_tokens + vocabulary.n_words + 1))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_found") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * unit).alias("base_score"), (F.col("hidden") + F.col("inner") + more).alias("score"),
    )
