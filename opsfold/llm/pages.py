"""Main text of web pages by consensus over each host's pages.

Pages of one host share a template, so they decide together where the article lies.  Every
page scores its containers by their share of its running text.  Spark adds up the scores of
equal paths, generalised tags and classes such as ``body/div.post``, over all pages of a host.
The innermost path that holds nearly all of the text wins, and every page is read again at
the article around it.  A page with little of its text at
that path is read at the best one of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_HOSTS = 200_000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|title|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_CONTAINERS = frozenset("body main article section div td table blockquote nav header footer aside form menu dialog button select ul ol".split())
_BLOCKS = _CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li tr pre dl dt dd figure figcaption hr address center details summary head html".split())
_VOID = frozenset("br img hr input meta link source wbr area base col embed param track".split())
#: Elements, and words of a class, id or role, that never belong to an article.
_ASIDE_TAGS = frozenset("nav header footer aside form menu dialog button select head".split())
_ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising adsense banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted "
    "related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

#: Words of such names that only say where or how something stands.
_PLACE_WORDS = frozenset("top bottom left right main site page inner outer list box bar wrap wrapper container block area section item items form links text".split())
NEARLY_ALL, OWN_SHARE = 0.95, 0.5


def _is_aside(name: str) -> bool:
    """Whether a class, id or role names an aside as a whole: ``top-banner`` does, ``share-price`` doesn't."""
    words = {w for w in re.split(r"[^a-z]+", name) if w} - _PLACE_WORDS
    return bool(words) and words <= _ASIDE_WORDS


def page_blocks(html: str) -> list[tuple[tuple[str, ...], str, int]]:
    """Text blocks outside asides in page order: path of containers, text, characters inside links."""
    blocks, parts, linked = [], [], 0
    stack: list[tuple[str, str, bool]] = []  # tag, path step, aside
    hidden = links = at = 0

    def text(piece: str) -> None:
        nonlocal linked
        if piece and not hidden:
            parts.append(piece)
            linked += len(piece) * (links > 0)

    def end() -> None:
        nonlocal linked
        if parts and (joined := " ".join(unescape("".join(parts)).split())):
            blocks.append((tuple(step for _, step, _ in stack), joined, linked))
        parts.clear()
        linked = 0

    for m in _TOKEN.finditer(html):
        text(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br" or tag in ("td", "th"):
            text(" ")
        if tag == "a":
            links = 0 if m[2] else 1
        if tag not in _BLOCKS:
            continue
        if tag != "td":
            end()
        if tag not in _CONTAINERS and tag != "head" or tag in _VOID:
            continue
        if not m[2]:
            names = [x.strip("\"'").lower() for _, x in _NAMES.findall(m[4])]
            marks = {name for x in names for name in x.split()}
            kind = next((x.strip("\"'").split() for k, x in _NAMES.findall(m[4]) if k.lower() == "class"), [])
            step = ".".join([tag, *sorted(re.sub(r"\d+", "0", c.lower()) for c in kind)])
            aside = tag in _ASIDE_TAGS or (tag != "body" and any(map(_is_aside, marks)))
            stack.append((tag, step, aside))
            hidden += aside
        elif any(x[0] == tag for x in stack):
            while stack:
                closed = stack.pop()
                hidden -= closed[2]
                if closed[0] == tag:
                    break
    text(html[at:])
    end()
    return blocks


def container_shares(blocks: list[tuple[tuple[str, ...], str, int]]) -> dict[str, float]:
    """Share of the page's running text (text outside links) that lies in each container path; "" is the whole page."""
    held: dict[str, int] = {}
    for path, text, linked in blocks:
        for depth in range(len(path) + 1):
            name = "/".join(path[:depth])
            held[name] = held.get(name, 0) + max(len(text) - 2 * linked, 0)
    total = held.get("", 0)
    return {name: own / total for name, own in held.items()} if total else {}


def whole_article(path: str) -> str:
    """The container whose text belongs with that at ``path``: the article or main element around it, else the one next up.

    Headlines and leads are short and often stand beside the container of the running text.
    """
    steps = path.split("/")
    for depth in range(len(steps), 0, -1):
        if steps[depth - 1].split(".")[0] in ("article", "main"):
            return "/".join(steps[:depth])
    return "/".join(steps[:-1]) if len(steps) > 2 else path


def text_at(blocks: list[tuple[tuple[str, ...], str, int]], path: str | None) -> str:
    """The blocks in containers with that path; if they are only a small part of the page, those in its own best container."""
    def inside(wanted: str) -> list[str]:
        return [t for p, t, _ in blocks if not wanted or (own := "/".join(p)) == wanted or own.startswith(wanted + "/")]

    shares = container_shares(blocks)
    if path is None or shares.get(path, 0.0) < OWN_SHARE:
        path = max((k for k in shares if shares[k] >= NEARLY_ALL), key=lambda k: (k.count("/") + bool(k), k), default="")
    return "\n".join(inside(whole_article(path)))


def _votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        votes: dict[tuple[str, str], float] = {}
        for host, html in zip(batch["host"], batch["html"], strict=True):
            for path, share in container_shares(page_blocks(html)).items():
                votes[host, path] = votes.get((host, path), 0.0) + share
        yield pd.DataFrame([(h, p, v) for (h, p), v in votes.items()], columns=["host", "path", "vote"])


def _extracted(html: pd.Series, path: pd.Series) -> pd.Series:
    return pd.Series([text_at(page_blocks(h), p) for h, p in zip(html, path, strict=True)], dtype=object)


def extract_pages(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (``page_id``, ``url``, ``html``): its main ``text``, blocks joined by line feeds.

    A NULL or empty page, and one without text outside menus and the like, has an empty
    text.  Pages whose URL is NULL or names no host form one group.  Of equally deep paths
    the one with more text wins, then the one that sorts last.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    read = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    votes = read.select("host", "html").mapInPandas(_votes, "host string, path string, vote double")
    votes = votes.groupBy("host", "path").agg(F.round(F.sum("vote"), 6).alias("vote")).checkpoint()
    # The innermost container that holds nearly all running text of the host's pages.
    pages_read = votes.where("path = ''").select("host", F.col("vote").alias("pages"))
    depth = F.size(F.split("path", "/"))
    winners = votes.join(pages_read, "host").where(F.col("vote") >= F.col("pages") * NEARLY_ALL).groupBy("host")
    winners = winners.agg(F.max(F.struct(F.when(F.col("path") == "", 0).otherwise(depth), "vote", "path"))["path"].alias("path")).checkpoint()
    if winners.count() <= MAX_BROADCAST_HOSTS:
        winners = F.broadcast(winners)
    return read.join(winners, "host", "left").select("page_id", "url", F.pandas_udf(_extracted, "string")("html", "path").alias("text"))
