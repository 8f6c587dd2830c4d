"""Allow and block URLs by wildcard rules, all rules at once in one pass over each URL.

A rule is a glob over the canonical URL, ``host + path``: ``*`` stands for any run of characters
but ``/``, ``**`` for any run, ``?`` for one character; a backslash takes the next character as it
is. All globs are packed into one bit-parallel automaton (Shift-And with wildcards): a bit per glob
position in as many 64-bit words as needed, moved on for every URL of a batch by a handful of
vector operations per character. A URL leaves the scan as soon as its state can't change any more,
so long paths and query-like tails cost nothing.

Null URLs and URLs without ``://`` have an empty host and path, so that only globs matching the
empty text fit them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellvet.udf import ship_by_value

ship_by_value(__name__)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``name`` is reported for URLs that the rule decides; any of ``globs`` may fit."""

    name: str
    verdict: str
    globs: tuple[str, ...]


def site_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """A rule for a host with all its subdomains, and the paths that start with ``path``."""
    literal = "".join("\\" + c if c in "*?\\" else c for c in host + path)
    return UrlRule(host + path, verdict, (f"{literal}**", f"*.{literal}**"))


class GlobAutomaton:
    """Shift-And masks of many globs over UTF-8 bytes.

    Bit ``start`` of a glob is on before the first byte; bit ``start + k`` says that the text read
    so far fits the glob's first ``k`` tokens. ``step[c]`` holds the bits that byte ``c`` may turn
    on from their left neighbour, ``stay[c]`` those that ``c`` leaves on (wildcard runs, and the
    later bytes of a character taken by ``?``).
    """

    def __init__(self, globs: Sequence[str]):
        parsed = [self._tokens(g) for g in globs]
        n_bits = sum(len(tokens) + 1 for tokens, _ in parsed)
        step = np.zeros((256, n_bits), bool)
        stay = np.zeros((256, n_bits), bool)
        first = np.zeros(n_bits, bool)
        self.accept = []
        start = 0
        inner = np.zeros(256, bool)
        inner[0x80:0xC0] = True
        for tokens, runs in parsed:
            first[start] = True
            for k, token in enumerate(tokens, 1):
                if token is None:
                    step[:, start + k] = ~inner
                    stay[inner, start + k] = True
                else:
                    step[token, start + k] = True
            for k, wide in runs.items():
                stay[:, start + k] |= True if wide else np.arange(256) != ord("/")
            start += len(tokens) + 1
            self.accept.append(start - 1)
        self.words = -(-n_bits // 64)
        self.first = self._pack(first[None])[0]
        self.step, self.stay = self._pack(step), self._pack(stay)
        # a state whose bits all stay on for every byte and lead nowhere else is settled
        leads = np.append(step.any(axis=0)[1:], False)
        self.open = ~self._pack((stay.all(axis=0) & ~leads)[None])[0]

    @staticmethod
    def _tokens(glob: str) -> tuple[list[int | None], dict[int, bool]]:
        """Bytes (``None``: any character), and for token counts followed by a run: is it ``**``."""
        tokens: list[int | None] = []
        runs: dict[int, bool] = {}
        i = 0
        while i < len(glob):
            c = glob[i]
            if c == "*":
                wide = glob[i : i + 2] == "**"
                runs[len(tokens)] = runs.get(len(tokens), False) or wide
                i += 1 + wide
                continue
            if c == "?":
                tokens.append(None)
            else:
                i += c == "\\" and i + 1 < len(glob)
                tokens.extend(glob[i].encode())
            i += 1
        return tokens, runs

    def _pack(self, bits: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(bits), self.words * 64), bool)
        padded[:, : bits.shape[1]] = bits
        return np.packbits(padded, axis=1, bitorder="little").view("<u8")

    def match(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Which glob fits which text ``data[start:end]``, as a boolean matrix."""
        final = np.tile(self.first, (len(starts), 1))
        rows = np.arange(len(starts))
        at, state = starts.astype(np.int64), final.copy()
        while len(rows):
            live = (at < ends[rows]) & ((state & self.open) != 0).any(axis=1)
            if not live.all():
                final[rows[~live]] = state[~live]
                rows, at, state = rows[live], at[live], state[live]
                if not len(rows):
                    break
            byte = data[at]
            moved = state << np.uint64(1)
            moved[:, 1:] |= state[:, :-1] >> np.uint64(63)
            state = (moved & self.step[byte]) | (state & self.stay[byte])
            at = at + 1
        accept = np.array(self.accept)
        return (final[:, accept // 64] >> (accept % 64).astype(np.uint64)) & np.uint64(1) != 0


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def deciding_rule(rules: Sequence[UrlRule]):
    """Column function: position of the rule that decides a canonical URL, -1 if none fits.

    The rule with the longest name wins, the earlier one among equally long names.
    """
    order = sorted(range(len(rules)), key=lambda i: -len(rules[i].name))
    globs = [(g, i) for i in order for g in rules[i].globs]
    automaton = GlobAutomaton([g for g, _ in globs])
    owner = np.array([i for _, i in globs] + [-1])

    @F.arrow_udf("int")
    def decide(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for urls in batches:
            urls = urls.cast(pa.large_binary())
            offsets = np.frombuffer(urls.buffers()[1], np.int64)[urls.offset : urls.offset + len(urls) + 1]
            data = np.frombuffer(urls.buffers()[2] or b"", np.uint8)
            fits = automaton.match(data, offsets[:-1], offsets[1:])
            best = np.where(fits.any(axis=1), fits.argmax(axis=1), len(globs))
            yield pa.array(owner[best], pa.int32())

    return decide


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with the columns ``host``, ``path``, ``rule`` and ``verdict`` put in place or added.

    ``rule`` is the name of the deciding rule or null; ``verdict`` is that rule's, else ``default``.
    Every row comes back, repeated and null URLs too. Columns of the input that bear one of the four
    names are replaced.
    """
    host, path = url_host(F.col(url)), url_path(F.col(url))
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    found = pages.select(*kept, host.alias("host"), path.alias("path"))
    if not rules:
        return found.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    at = deciding_rule(rules)(F.concat("host", "path"))
    names = F.array(*[F.lit(r.name) for r in rules])
    verdicts = F.array(*[F.lit(r.verdict) for r in rules])
    decided = found.select("*", F.struct(at.alias("i")).alias("_decided"))
    i = F.col("_decided.i")
    return decided.withColumns(
        {"rule": F.when(i >= 0, F.get(names, i)), "verdict": F.when(i >= 0, F.get(verdicts, i)).otherwise(default)}
    ).drop("_decided")
