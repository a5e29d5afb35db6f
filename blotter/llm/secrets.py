"""Secret scans: base patterns, and automata inferred from labelled credentials.

For each credential format the labelled examples are read into a prefix tree,
and states whose continuations are statistically compatible are merged (red-blue
state merging with Hoeffding bounds).  The result is a small probabilistic
automaton: the fixed parts of a format stay a chain, its random part becomes a
loop.  Every long token of a text is scored by each automaton, from its start and
from behind each ``=`` and ``/`` in it, as in assignments, URLs and paths.  A part is
reported if it is as likely for the format, per character, as the format's examples.
Spans of the base patterns are always reported.
"""

from __future__ import annotations

import hashlib
import math
import re
import string
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.store import documents

ASSIGN = re.compile(r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9_+/=.-])[A-Za-z0-9_+/=.-]{20,}")
#: Where a credential may begin inside a candidate, and the characters that may follow it there.
BEHIND, AFTER = re.compile(r"[=/](?![=/])"), "=/."
BASE = ("assign", "access", "hex")
#: Confidence of the test that two states differ.
ALPHA = 0.01
#: How much less likely than the least likely example, as the log of a character's probability, a credential may be.
SLACK = 0.5

#: Published formats of credentials: fixed start, then how many characters of which alphabet.
FORMATS = {
    "github": ("ghp_", 36, string.ascii_letters + string.digits),
    "github_oauth": ("gho_", 36, string.ascii_letters + string.digits),
    "github_server": ("ghs_", 36, string.ascii_letters + string.digits),
    "github_grained": ("github_pat_", 82, string.ascii_letters + string.digits + "_"),
    "gitlab": ("glpat-", 20, string.ascii_letters + string.digits + "-_"),
    "npm": ("npm_", 36, string.ascii_letters + string.digits),
    "google": ("AIza", 35, string.ascii_letters + string.digits + "-_"),
    "payment": ("sk_live_", 24, string.ascii_letters + string.digits),
    "chat": ("xoxb-", 48, string.ascii_letters + string.digits + "-"),
    "web_token": ("eyJ", 120, string.ascii_letters + string.digits + "-_."),
}


def labelled_credentials(number: int = 600) -> dict[str, list[str]]:
    """Made-up credentials of each published format, the same in every run."""
    draw = Random(7)
    return {name: [start + "".join(draw.choices(letters, k=size)) for _ in range(number)]
            for name, (start, size, letters) in FORMATS.items()}


class Automaton:
    """A probabilistic automaton: ``states[i]`` maps a character to (next state, log probability)."""

    def __init__(self, examples: list[str]):
        self._visits, self._ends, self._next = [0], [0], [{}]
        for text in examples:
            state = 0
            self._visits[0] += 1
            for char in text:
                if char not in self._next[state]:
                    self._next[state][char] = len(self._next)
                    self._visits.append(0)
                    self._ends.append(0)
                    self._next.append({})
                state = self._next[state][char]
                self._visits[state] += 1
            self._ends[state] += 1
        self._counts = [{c: self._visits[t] for c, t in edges.items()} for edges in self._next]
        self._merge_all()
        self.states = [{c: (t, math.log(self._counts[s][c] / self._visits[s])) for c, t in edges.items()}
                       for s, edges in enumerate(self._next)]
        scores = sorted(self.score(text) for text in examples)
        # A new credential may be less likely than all examples; what starts alike but isn't one is far less likely.
        self.least = scores[0] - SLACK if scores else 0.0
        self.shortest = min(map(len, examples), default=0)

    def _alike(self, a: int, b: int) -> bool:
        """Whether ends and continuations of two states are equally frequent, as far as the examples tell."""
        stack = [(a, b)]
        while stack:
            a, b = stack.pop()
            n, m = self._visits[a], self._visits[b]
            bound = math.sqrt(0.5 * math.log(2 / ALPHA)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self._ends[a] / n - self._ends[b] / m) > bound:
                return False
            for char in self._counts[a].keys() | self._counts[b].keys():
                if abs(self._counts[a].get(char, 0) / n - self._counts[b].get(char, 0) / m) > bound:
                    return False
            stack += [(self._next[a][c], self._next[b][c]) for c in self._next[a].keys() & self._next[b].keys()
                      if bound < 1]
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add a state that is still a tree to another one, with everything below it."""
        stack = [(into, tree)]
        while stack:
            a, b = stack.pop()
            self._visits[a] += self._visits[b]
            self._ends[a] += self._ends[b]
            for char, target in self._next[b].items():
                self._counts[a][char] = self._counts[a].get(char, 0) + self._counts[b][char]
                if char in self._next[a]:
                    stack.append((self._next[a][char], target))
                else:
                    self._next[a][char] = target

    def _merge_all(self) -> None:
        kept = [0]
        while True:
            # States that many examples passed come first.  One seen rarely is like any other, and joins the latest.
            edge = max(((self._visits[t], s, c, t) for s in kept for c, t in self._next[s].items() if t not in kept), default=None)
            if edge is None:
                break
            _, state, char, target = edge
            match = next((k for k in reversed(kept) if self._alike(k, target)), None)
            if match is None:
                kept.append(target)
            else:
                self._next[state][char] = match
                self._fold(match, target)
        index = {s: i for i, s in enumerate(kept)}
        self._next = [{c: index[t] for c, t in self._next[s].items()} for s in kept]
        self._visits, self._ends, self._counts = ([x[s] for s in kept]
                                                  for x in (self._visits, self._ends, self._counts))

    def score(self, text: str) -> float:
        """Mean log probability of a character; minus infinity for a text the automaton can't produce."""
        state, total = 0, 0.0
        for char in text:
            if char not in self.states[state]:
                return -math.inf
            state, step = self.states[state][char]
            total += step
        return total / max(1, len(text))

    def longest(self, text: str, begin: int = 0) -> int:
        """The end of the longest credential from ``begin`` on, 0 if there is none.

        It ends with the text or before one of the characters ``AFTER``.
        """
        state, total, end = 0, 0.0, 0
        for at in range(begin, len(text) + 1):
            size = at - begin
            if (at == len(text) or text[at] in AFTER) and size >= max(1, 0.8 * self.shortest) and total / size >= self.least:
                end = at
            if at == len(text) or text[at] not in self.states[state]:
                break
            state, step = self.states[state][text[at]]
            total += step
        return end


@lru_cache(maxsize=1)
def _published() -> dict[str, Automaton]:
    return {name: Automaton(examples) for name, examples in labelled_credentials().items()}


def find_secrets(text: str, automata: dict[str, Automaton]) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, in order of place and kind."""
    found: dict[str, list[tuple[int, int]]] = defaultdict(list)
    if ":" in text or "=" in text:
        found["assign"] = [m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found["access"] = [m.span() for m in ACCESS.finditer(text)]
    found["hex"] = [m.span() for m in HEX.finditer(text)]
    base = [span for name in BASE for span in found[name]]
    for match in CANDIDATE.finditer(text):
        low, token, free = match.start(), match[0].rstrip(".="), 0
        for begin in (0, *(m.end() for m in BEHIND.finditer(token))):
            if begin < free:
                continue
            kind, end = next(((name, end) for name, automaton in automata.items()
                              if (end := automaton.longest(token, begin))), ("", 0))
            if kind and not any(a < low + end and low + begin < b for a, b in base):
                found[kind].append((low + begin, low + end))
                free = end
    rank = {name: i for i, name in enumerate((*BASE, *automata))}
    return sorted(((kind, *span) for kind, spans in found.items() for span in spans),
                  key=lambda s: (s[1], rank[s[0]], s[2]))


FOUND = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def scan(docs: DataFrame, automata: dict[str, Automaton] | None = None) -> DataFrame:
    """Secrets of every row of ``docs`` (doc_id, text), null texts read as empty.

    ``spans`` lists kind:start:end in code points, end exclusive; ``base_sha256`` is the digest of the
    same list for the base patterns alone.  Rows without secrets have zero counts and an empty list.
    """
    automata = _published() if automata is None else automata

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                spans = find_secrets(text.as_py() or "", automata)
                base = [s for s in spans if s[0] in BASE]
                listed = [",".join("%s:%d:%d" % s for s in part) for part in (base, spans)]
                rows.append((doc, *(sum(s[0] == kind for s in base) for kind in BASE),
                             hashlib.sha256(listed[0].encode()).hexdigest(), listed[1]))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2
            names = [part.split()[0] for part in FOUND.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds)], names)

    return documents(docs, "doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(run, FOUND)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document of the table."""
    return scan(spark.read.parquet(f"{root}/documents.parquet"))


def mask(docs: DataFrame, automata: dict[str, Automaton] | None = None, text: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by its kind in angle brackets; no row goes."""
    automata = _published() if automata is None else automata

    @F.pandas_udf("string")
    def masked(texts):
        def one(value):
            if value is None:
                return None
            parts, place = [], 0
            for kind, low, high in find_secrets(value, automata):
                if low >= place:
                    parts += [value[place:low], f"<{kind}>"]
                place = max(place, high)
            return "".join(parts) + value[place:] if parts else value
        return texts.map(one)

    return docs.withColumn(text, masked(F.col(text)))
