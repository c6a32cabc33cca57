"""Personal data in texts: patterns, and a character tagger for what they miss.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.  The tagger,
a bidirectional LSTM with CRF transitions, learns from windows around the spans that they
label, many of them rewritten the way people write such data to hide it ("ann at example
dot org"), and from plain windows.  It reads whole texts, and adds a span where no pattern
matched and the characters pass the kind's own check.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tagging import Tagger, encode

KINDS = ("email", "ip", "card", "phone")
SAMPLE_WINDOWS, WINDOW, STEPS, MARGIN = 3_000, 96, 500, 24

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: An e-mail address with its at sign in brackets or spelled out; spelled out, the dots are too.
_HIDDEN_EMAIL = re.compile(
    r"[a-z0-9._%+-]+(?: ?[\[({] ?(?:at|@) ?[\])}] ?[a-z0-9-]+(?:(?:\.| ?[\[({] ?(?:dot|\.) ?[\])}] ?| dot )[a-z0-9-]+)+"
    r"| at [a-z0-9-]+(?: dot [a-z0-9-]+)+)",
    re.IGNORECASE,
)
_HIDDEN_DOT = re.compile(r" ?[\[({]\.[\])}] ?| \. ?")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")
_STRETCH = re.compile(rf"[0-9@](?:[^0-9@]{{0,{2 * MARGIN}}}[0-9@])*")

Span = tuple[int, int, int]  # start, place in KINDS, end


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    parts = text.split(".")
    return len(parts) == 4 and all(_digits(p) == p != "" and len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in parts)


def _is_card(text: str) -> bool:
    digits = [int(c) for c in _digits(text)[::-1]] if len(text) < 200 or 14 <= len(_digits(text)) <= 19 else []
    return 14 <= len(digits) <= 19 and sum(digits[::2] + [d * 2 - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0


def _is_phone(text: str) -> bool:
    return 10 <= len(_digits(text)) <= 15


def _is_hidden_ip(text: str) -> bool:
    return _is_ip(_HIDDEN_DOT.sub(".", text))


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns find, by start and then kind; time is linear in the text."""
    found, last = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at)):
            found.append((start, 0, m.end()))
            last = m.end()
        at = text.find("@", max(at + 1, last))
    if _HINT.search(text):
        for kind, pattern, valid in ((1, _IP, _is_ip), (2, _CARD, _is_card), (3, _PHONE, _is_phone)):
            found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if valid(m[0])]
    return sorted(found)


def _stretches(text: str) -> list[tuple[int, int]]:
    """Where digits or at signs stand, with a margin; disjoint and in order."""
    out: list[tuple[int, int]] = []
    for m in _STRETCH.finditer(text):
        start, end = max(m.start() - MARGIN, 0), min(m.end() + MARGIN, len(text))
        if out and start <= out[-1][1]:
            start = out.pop()[0]
        out.append((start, end))
    return out


def _labelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            spans = pattern_spans(text) if _HINT.search(text) else []
            for start, end in _stretches(text) if spans else []:
                for a in range(start, end, WINDOW):
                    own = [(s - a, k, e - a) for s, k, e in spans if s < a + WINDOW and e > a]
                    rows.append((text[a : a + WINDOW], [x for s in own for x in s]))
        yield pd.DataFrame(rows, columns=["text", "spans"])


def _varied(text: str, spans: list[Span], rng: random.Random) -> tuple[str, list[Span]]:
    """The window with many of its whole spans rewritten: spelled-out or bracketed signs, other separators, no country code."""
    out, moved, last = "", [], 0
    for start, kind, end in spans:
        if start < last or end > len(text):
            continue
        own = text[start:end]
        if kind == 0 and rng.random() < 0.5:
            at, dot = rng.choice([(" at ", " dot "), (" (at) ", "."), ("[at]", "[dot]"), (" [at] ", " [dot] "), ("(at)", "."), (" AT ", " DOT ")])
            name, domain = own.rsplit("@", 1)
            own = name + at + domain.replace(".", dot)
        elif kind == 1 and rng.random() < 0.4:
            own = own.replace(".", rng.choice(["[.]", "(.)", " . "]))
        elif kind == 2 and rng.random() < 0.3:
            sign, digits = rng.choice("./_"), _digits(own)
            own = sign.join(digits[i : i + 4] for i in range(0, len(digits), 4))
        elif kind == 3 and rng.random() < 0.3:
            own = re.sub(r"^\+[0-9]{1,2} ?", "", own)
        out += text[last:start]
        moved.append((len(out), kind, len(out) + len(own)))
        out, last = out + own, end
    return out + text[last:], moved


def _drawn(windows: DataFrame, sample: int) -> list:
    """At most ``sample`` rows in the order of a hash; a first cut by the hash keeps what tasks send in bounds."""
    place = F.xxhash64("text", F.lit(11))
    share = 2 * sample / max(windows.count(), 1)
    if share < 1:
        windows = windows.where(F.pmod(place, F.lit(1 << 30)) < int(share * (1 << 30)))
    return windows.orderBy(place, "text").limit(sample).collect()


def train_tagger(docs: DataFrame, steps: int = STEPS, sample: int = SAMPLE_WINDOWS) -> Tagger | None:
    """Train on at most ``sample`` windows with spans and as many others, chosen by a hash; None if no text has a span."""
    texts = docs.select("text").where("length(text) > 0")
    windows = _drawn(texts.where(F.col("text").rlike("[0-9@]")).mapInPandas(_labelled, "text string, spans array<int>").checkpoint(), sample)
    if not windows:
        return None
    anywhere = F.pmod(F.xxhash64("text"), F.length("text")).cast("int") + 1
    plain = [r["text"] for r in _drawn(texts.select(F.substring("text", anywhere, F.lit(WINDOW)).alias("text")), sample)]
    rng = random.Random(12)
    rows = [(text, [tuple(flat[j : j + 3]) for j in range(0, len(flat), 3)]) for text, flat in windows]
    rows += [(text, pattern_spans(text)) for text in plain]
    symbols, tags = np.full((len(rows), WINDOW), 32), np.zeros((len(rows), WINDOW), dtype=np.int64)
    for i, (text, spans) in enumerate(rows):
        if all(0 <= s and e <= len(text) for s, _, e in spans):
            text, spans = _varied(text, spans, rng)
        own = encode(text)[:WINDOW]
        symbols[i, : len(own)] = own
        for start, kind, end in spans:
            tags[i, max(start, 0) : end] = 2 * kind + 2
            if 0 <= start < WINDOW:
                tags[i, start] = 2 * kind + 1
    tagger = Tagger(2 * len(KINDS) + 1)
    tagger.train(symbols, tags, steps)
    return tagger


def find_spans(texts: list[str], tagger: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text its pattern spans, and all spans: theirs and the tagger's that overlap none of them."""
    found = [(base, list(base)) for base in map(pattern_spans, texts)]
    for text, (_, every), tagged in zip(texts, found, tagger.spans(texts) if tagger else [], strict=tagger is not None):
        for start, kind, end in tagged:
            valid = (_HIDDEN_EMAIL.fullmatch, _is_hidden_ip, _is_card, _is_phone)[kind]
            own = text[start:end]
            if valid(own) and own == own.strip() and all(end <= s or e <= start for s, _, e in every):
                every.append((start, kind, end))
    return [(base, sorted(every)) for base, every in found]


def personal_data(text: Column, tagger: Tagger | None) -> Column:
    """A struct (``base``, ``spans``) of span lists for a text column; NULL and empty texts have none.

    A span is (``start``, ``kind``, ``end``) in code points, the end exclusive, ordered by start
    and then by kind as in ``KINDS``.  Patterns of one kind don't overlap, those of different kinds may.
    """
    one = "array<struct<start: int, kind: string, end: int>>"

    def run(texts: pd.Series) -> pd.DataFrame:
        found = find_spans([t or "" for t in texts], tagger)
        named = lambda spans: [{"start": s, "kind": KINDS[k], "end": e} for s, k, e in spans]
        return pd.DataFrame({"base": [named(b) for b, _ in found], "spans": [named(s) for _, s in found]})

    return F.pandas_udf(run, f"struct<base: {one}, spans: {one}>")(text)
