"""Language identification with interpolated Kneser-Ney character models.

One 4-gram model per language is fitted on a bounded sample of labelled texts.  Spark
counts the character 4-grams; their number follows the sample's bound, so the model is
built on the driver and sent to every task.  The grams of each order lie in one sorted
array of 64-bit hashes with a column of probabilities per language, and whole texts are
looked up with binary searches, many at a time.  A text gets the language whose model
has the lowest cross-entropy per character.

Rejection is calibrated on labelled texts that the counts leave out: for every language
the expected cross-entropy and its spread by text length are fitted, and a text that lies
``limit`` spreads or more above what its language's texts show is in none of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
SAMPLE_PER_LANGUAGE = 5_000
CHUNK = 1 << 18
_SPACE, _EDGE = 32, 1
_STEP = np.uint64(0x9E3779B97F4A7C55)
_TEMPERATURES = 2.0 ** np.arange(0, 9)


@cache
def _folded() -> np.ndarray:
    """For every code point its lower-case letter, or a space for what is no letter."""
    table = np.full(0x110000, _SPACE, dtype=np.uint32)
    for c in range(0x110000):
        if (x := chr(c)).isalpha():
            table[c] = ord(x.lower()[0])
    return table


def symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Folded symbols of all texts in a row, each after an edge of three marks; where each text starts."""
    edge = "\0" * (ORDER - 1)
    codes = np.frombuffer((edge + edge.join(texts)).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    begins = np.concatenate([[0], np.cumsum([len(t) + ORDER - 1 for t in texts])])
    folded = _folded()[codes]
    for i in range(ORDER - 1):
        folded[begins[:-1] + i] = _EDGE
    keep = np.ones(len(folded), dtype=bool)
    keep[1:] = (folded[1:] != _SPACE) | (folded[:-1] != _SPACE)
    return folded[keep], np.concatenate([[0], np.cumsum(keep)])[begins]


def _keys(grams: np.ndarray) -> np.ndarray:
    """Hashes of the rows of ``grams``; rows of different length have different constants."""
    keys = np.full(len(grams), grams.shape[1], dtype=np.uint64)
    for i in range(grams.shape[1]):
        keys = (keys + grams[:, i].astype(np.uint64)) * _STEP
        keys ^= keys >> np.uint64(29)
    return keys


def _windows(stream: np.ndarray, n: int) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(stream, n)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LanguageModel:
    """``grams[n]``: sorted hashes and log probabilities of n-grams; ``backoff[n]``: those of their contexts."""

    languages: list[str]
    grams: dict[int, tuple[np.ndarray, np.ndarray]]
    backoff: dict[int, tuple[np.ndarray, np.ndarray]]
    unseen: float = 0.0
    temperature: float = 1.0
    expected: np.ndarray | None = None

    def _log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        n = grams.shape[1]
        keys, table = self.grams[n]
        at, known = _find(keys, _keys(grams))
        out = table[at]
        if not known.all():
            rare = np.flatnonzero(~known)
            if n == 1:
                out[rare] = self.unseen
            else:
                lower = self._log_probabilities(grams[rare, 1:])
                contexts, weights = self.backoff[n]
                at, known = _find(contexts, _keys(grams[rare, :-1]))
                out[rare] = lower + np.where(known[:, None], weights[at], 0)
        return out

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Mean negative log2 probability per symbol under each language, and each text's letters."""
        sums = np.zeros((len(texts), len(self.languages)))
        letters, sizes = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
        row = 0
        while row < len(texts):
            last, size = row, 0
            while last < len(texts) and (last == row or size < CHUNK):
                size += len(texts[last])
                last += 1
            stream, begins = symbols(texts[row:last])
            own = np.repeat(np.arange(last - row), np.diff(begins))
            letters[row:last] = np.bincount(own[stream > _SPACE], minlength=last - row)
            inside = np.flatnonzero(stream[ORDER - 1 :] != _EDGE)
            own = own[ORDER - 1 :][inside]
            sizes[row:last] = np.bincount(own, minlength=last - row)
            for a in range(0, len(inside), CHUNK):
                found = self._log_probabilities(_windows(stream, ORDER)[inside[a : a + CHUNK]])
                for k in range(len(self.languages)):
                    sums[row:last, k] += np.bincount(own[a : a + CHUNK], weights=found[:, k], minlength=last - row)
            row = last
        return -sums / np.maximum(sizes, 1)[:, None], letters

    def _spread(self, best: np.ndarray, letters: np.ndarray) -> np.ndarray:
        mean, wide, short = self.expected[best].T
        return np.sqrt(wide + short / np.maximum(letters, 1))

    def predict(self, texts: list[str]) -> pd.DataFrame:
        """Language, share of belief in it, its cross-entropy and how far that lies above the expected one."""
        if not self.languages:
            return pd.DataFrame({"language": ["und"] * len(texts), "score": 0.0, "cross_entropy": 0.0, "excess": np.inf})
        found, letters = self.cross_entropies(texts)
        best = found.argmin(axis=1)
        lowest = found[np.arange(len(texts)), best]
        share = 1 / np.exp2((lowest[:, None] - found) * letters[:, None] / self.temperature).sum(axis=1)
        excess = (lowest - self.expected[best, 0]) / self._spread(best, letters)
        blank = letters == 0
        return pd.DataFrame(
            {
                "language": np.where(blank, "und", np.array(self.languages, dtype=object)[best]),
                "score": np.where(blank, 0.0, np.clip(share, 0, 1)),
                "cross_entropy": np.where(blank, 0.0, lowest),
                "excess": np.where(blank, np.inf, excess),
            }
        )

    def calibrate(self, texts: list[str], labels: list[str]) -> None:
        """Fit the expected cross-entropy by length, and the temperature of the shares, on labelled texts."""
        self.expected = np.tile([0.0, 1.0, 100.0], (len(self.languages), 1))
        if not texts:
            return
        found, letters = self.cross_entropies(texts)
        label = np.array([self.languages.index(x) for x in labels])
        found, letters, label = found[letters > 0], letters[letters > 0], label[letters > 0]
        for k in range(len(self.languages)):
            own, size = found[label == k, k], letters[label == k]
            if len(own):
                mean = np.average(own, weights=np.minimum(size, 1000))
                squares = (own - mean) ** 2
                short = np.average(squares * size, weights=1 / size) if len(own) > 1 else 100.0
                wide = squares[size >= np.median(size)].mean()
                self.expected[k] = mean, max(wide, 0.04), max(short, 1.0)
        gap = (found[np.arange(len(label)), label][:, None] - found) * letters[:, None]
        losses = [np.log2(np.exp2(np.minimum(gap / t, 500)).sum(axis=1)).mean() if len(label) else 0 for t in _TEMPERATURES]
        self.temperature = float(_TEMPERATURES[int(np.argmin(losses))])


def build_model(counts: pd.DataFrame) -> LanguageModel:
    """Interpolated Kneser-Ney models from rows (language, gram, n); ``gram`` lists the symbols."""
    languages = sorted(counts["language"].unique())
    per_language = []
    for name in languages:
        own = counts[counts["language"] == name]
        grams, n = np.array(own["gram"].tolist(), dtype=np.uint32).reshape(-1, ORDER), own["n"].to_numpy(dtype=np.float64)
        orders = {ORDER: (grams, n)}
        for order in range(ORDER - 1, 0, -1):
            # Lower orders count in how many contexts a gram occurs, not how often.
            grams, n = np.unique(grams[:, 1:], axis=0, return_counts=True)
            orders[order] = grams, n.astype(np.float64)
        per_language.append(orders)
    tables, backoff, unseen = {}, {}, 0.0
    for order in range(1, ORDER + 1):
        union = np.unique(np.concatenate([x[order][0] for x in per_language] or [np.zeros((1, order), np.uint32)]), axis=0)
        keys = _keys(union)
        by_key = np.argsort(keys)
        union, keys = union[by_key], keys[by_key]
        contexts = np.unique(_keys(union[:, :-1]))
        found, weights = np.zeros((len(union), len(languages))), np.zeros((len(contexts), len(languages)))
        for k, orders in enumerate(per_language):
            grams, n = orders[order]
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
            at = np.searchsorted(contexts, _keys(grams[:, :-1]))
            total, types = np.bincount(at, n, len(contexts)), np.bincount(at, minlength=len(contexts))
            left = np.where(total > 0, discount * types / np.maximum(total, 1), 1.0)
            if order == 1:
                lower = np.full(len(union), 1 / (len(union) + 1))
                unseen = min(unseen, np.log2(max(left[0], 1e-6) / (len(union) + 1)))
            else:
                at_lower, _ = _find(tables[order - 1][0], _keys(union[:, 1:]))
                lower = np.exp2(tables[order - 1][1][at_lower, k])
            found[:, k] = left[np.searchsorted(contexts, _keys(union[:, :-1]))] * lower
            found[np.searchsorted(keys, _keys(grams)), k] += (n - discount) / total[at]
            weights[:, k] = left
        tables[order] = keys, np.log2(found).astype(np.float32)
        backoff[order] = contexts, np.log2(weights).astype(np.float32)
    return LanguageModel(languages, tables, backoff, float(unseen))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        frame = batch.to_pandas()
        for name, texts in frame.groupby("language")["text"]:
            texts = texts.tolist()
            row = 0
            while row < len(texts):
                last, size = row, 0
                while last < len(texts) and (last == row or size < CHUNK):
                    size += len(texts[last])
                    last += 1
                windows = _windows(symbols(texts[row:last])[0], ORDER)
                windows = windows[windows[:, -1] != _EDGE]
                _, first, n = np.unique(_keys(windows), return_index=True, return_counts=True)
                yield pa.record_batch(
                    {
                        "language": pa.array([name] * len(n), pa.string()),
                        "gram": pa.array(windows[first].astype(np.int32).tolist(), pa.list_(pa.int32())),
                        "n": pa.array(n, pa.int64()),
                    }
                )
                row = last


def train_language_model(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit models on ``labelled`` (``text``, ``language``); rows with a NULL in either are left out.

    About ``sample_per_language`` texts of each language are read, chosen by a hash of the
    text, each one whole; a tenth of them calibrates the scores.  Without any row the model
    knows no language and calls every text undetermined.
    """
    labelled = labelled.select("text", F.col("language").cast("string").alias("language")).dropna()
    sizes = {r["language"]: r["count"] for r in labelled.groupBy("language").count().collect()}
    if not sizes:
        return LanguageModel([], {}, {})
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_per_language / n))]), F.col("language"))
    sample = labelled.withColumn("draw", draw / share).where("draw < 1")
    counted = sample.where("draw >= 0.1").select("language", "text").mapInArrow(_count_grams, "language string, gram array<int>, n long")
    model = build_model(counted.groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas())
    held_out = sample.where("draw < 0.1").where(F.col("language").isin(model.languages)).select("text", "language").toPandas()
    model.calibrate(held_out["text"].tolist(), held_out["language"].tolist())
    return model


def identify(model: LanguageModel, text: Column) -> Column:
    """A struct (language, score, cross_entropy, excess) for a text column.

    The language of a NULL text or one without letters is ``und``, with score 0 and an
    infinite excess.  Equal cross-entropies go to the language that sorts first.
    """

    @F.pandas_udf("language string, score double, cross_entropy double, excess double")
    def run(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts.fillna("").tolist())

    return run(text)


def accepted(prediction: Column, limit: float = 8.0) -> Column:
    """Whether a text is in one of the model's languages: its excess is below ``limit`` spreads."""
    return prediction["excess"] < limit
