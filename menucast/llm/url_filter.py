"""URL filtering by a bit-parallel automaton over wildcard rules.

All patterns are packed one after the other into 64-bit words, one bit per
pattern character. Reading a URL character shifts every bit one place on and
keeps those whose pattern character fits (Shift-And), so all patterns advance at
once over many URLs at once. Two wildcards hold their bit in place: ``*`` over any
characters, ``+`` over characters other than a slash.

Memory grows in proportion to the length of all patterns, and URLs are read in
slices whose bits fit a fixed size, so lists of many thousands of rules work too.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menucast.llm.common import read_table, text_slices

ANY, IN_HOST = "*", "+"
WORD_BITS = 64
STATE_VALUES = 1 << 18  # words and results held at once, over all URLs of a slice

# (host, path, verdict): holds for the host and its subdomains and paths with that start.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# Wildcard patterns over host and path that block a URL without such a rule.
BLOCKED = ("*casino*", "*cheap-pills*", "*free-bets*", "*/ads/*", "*/cgi-bin/*", "*.exe", "*.zip")


@dataclass(frozen=True)
class Automaton:
    """Shift-And masks of several wildcard patterns, as rows of 64-bit words."""

    fits: np.ndarray  # [256, words]: pattern characters that equal this byte
    holds: np.ndarray  # [256, words]: wildcards that this byte does not leave
    first: np.ndarray  # [words]: before any character
    last: np.ndarray  # [patterns]: the bit that ends each pattern

    @classmethod
    def of(cls, patterns: Sequence[str]) -> Automaton:
        """One start bit for each pattern, then one bit for each literal byte.

        A wildcard has no bit of its own: the bit before it stays set.
        """
        bits = sum(1 + sum(c not in (ANY, IN_HOST) for c in map(chr, p.encode())) for p in patterns)
        words = -(-max(bits, 1) // WORD_BITS)
        fits, holds = np.zeros((256, words), np.uint64), np.zeros((256, words), np.uint64)
        first, last = np.zeros(words, np.uint64), np.zeros(len(patterns), np.int64)
        at = -1
        for number, pattern in enumerate(patterns):
            at += 1
            first[at // WORD_BITS] |= np.uint64(1 << at % WORD_BITS)
            for byte in pattern.encode():
                if chr(byte) in (ANY, IN_HOST):
                    word, bit = at // WORD_BITS, np.uint64(1 << at % WORD_BITS)
                    stays = np.ones(256, bool)
                    stays[ord("/")] = chr(byte) == ANY
                    holds[stays, word] |= bit
                else:
                    at += 1
                    fits[byte, at // WORD_BITS] |= np.uint64(1 << at % WORD_BITS)
            last[number] = at
        return cls(fits, holds, first, last)

    def slices(self, texts: list[bytes]) -> Iterator[tuple[slice, np.ndarray]]:
        """``match`` for as many texts at a time as fit the state size."""
        step = max(1, STATE_VALUES // (len(self.first) + len(self.last)))
        for i in range(0, len(texts), step):
            yield slice(i, i + step), self.match(texts[i:i + step])

    def match(self, texts: list[bytes]) -> np.ndarray:
        """[texts, patterns]: whether each whole text fits each pattern."""
        lengths = np.array([len(t) for t in texts])
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(texts), np.uint8)
        starts = (np.cumsum(lengths) - lengths)[order]
        left = lengths[order]
        state = np.repeat(self.first[None], len(texts), axis=0)
        for i in range(int(left[0]) if len(texts) else 0):
            n = int(np.searchsorted(-left, -i, side="left"))  # texts longer than i
            seen, now = data[starts[:n] + i], state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(WORD_BITS - 1)
            state[:n] = moved & self.fits[seen] | now & self.holds[seen]
        out = np.zeros((len(texts), len(self.last)), bool)
        out[order] = state[:, self.last // WORD_BITS] >> (self.last % WORD_BITS).astype(np.uint64) & np.uint64(1)
        return out


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both '' without '://'."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.encode().lower().decode(), slash + path


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
               blocked: Sequence[str] = BLOCKED) -> DataFrame:
    """page_id, ``host``, ``path``, the longest fitting ``rule`` and the ``verdict`` on each URL.

    Without a fitting rule the verdict is 'block' if a pattern of ``blocked``
    fits host and path, else 'allow'; so a null URL is allowed. Rules of equal
    length rank in the order given.
    """
    ranked = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    # A rule's characters are literal: none of them may be a wildcard.
    if any(c in h + p for h, p, _ in ranked for c in (ANY, IN_HOST)):
        raise ValueError("rules name hosts and paths without wildcards")
    # A dot before each URL lets one pattern fit a host and its subdomains.
    automaton = Automaton.of([*(f"{IN_HOST}.{host}{path}{ANY}" for host, path, _ in ranked), *("." + p for p in blocked)])
    names = np.array([h + p for h, p, _ in ranked] + [None], object)
    verdicts = np.array([v for _, _, v in ranked] + [None], object)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, urls in text_slices(batch, "url"):
                parts = [split_url(u) for u in urls]
                by_rule, stopped = np.zeros(len(urls), np.int64), np.zeros(len(urls), bool)
                for at, fits in automaton.slices([f".{h}{p}".encode() for h, p in parts]):
                    own = fits[:, :len(ranked)]
                    by_rule[at] = np.column_stack([own, np.ones(len(own), bool)]).argmax(axis=1)
                    stopped[at] = fits[:, len(ranked):].any(axis=1)
                other = np.where(stopped, "block", "allow")
                yield pa.RecordBatch.from_arrays(
                    [rows.column("page_id"), *(pa.array(x, pa.string()) for x in (
                        [h for h, _ in parts], [p for _, p in parts], names[by_rule],
                        np.where(by_rule < len(ranked), verdicts[by_rule], other)))],
                    ["page_id", "host", "path", "rule", "verdict"])

    return pages.select(F.col("page_id").cast("long"), "url").mapInArrow(
        judge, "page_id long, host string, path string, rule string, verdict string")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(read_table(spark, data_dir, "pages"))
