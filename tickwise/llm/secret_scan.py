"""Find leaked credentials in texts with one combined automaton.

Every rule's regular expression is compiled into one deterministic automaton
(subset construction, then minimisation), stored as transition rows.  A text is
read once, byte by byte, for all rules together; only where a rule accepts does
the scanner look back for the start of the match.

Results: spans are code points with an exclusive end, leftmost and
non-overlapping within a rule.  A null or empty text has no spans.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret.

    ``pattern`` must end in a run of one character class, in a fixed text or in
    a part of which every beginning matches too, so that a match, once accepted,
    ends where acceptance ends.  ``min_length`` counts the whole match,
    ``min_value`` the run at its end; a match below either still uses up its text.
    """

    kind: str
    pattern: str
    min_length: int = 1
    min_value: int = 1


# Supported syntax: literals, \xHH, classes, groups, (?i:...), |, ?, *, + and {n,}.
RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        min_value=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]+", min_length=40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=24),
    # With the key itself: base64 in lines, which may be indented or joined by a
    # written-out "\n", after the headers of an encrypted key.
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
        r"([A-Za-z0-9+/=\\\x0D]|\x0A[\x20\x09]*|(Proc|DEK)-[A-Za-z0-9:,\x20-]*)*",
    ),
)
BASE_KINDS = ("assign", "access", "hex")

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"
_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


@dataclass
class _Nfa:
    """Thompson automaton: empty moves and moves on a set of bytes."""

    free: list[list[int]] = field(default_factory=list)
    moves: list[list[tuple[frozenset[int], int]]] = field(default_factory=list)

    def state(self) -> int:
        self.free.append([])
        self.moves.append([])
        return len(self.free) - 1

    def reversed(self) -> _Nfa:
        back = _Nfa([[] for _ in self.free], [[] for _ in self.moves])
        for source, targets in enumerate(self.free):
            for target in targets:
                back.free[target].append(source)
        for source, arcs in enumerate(self.moves):
            for chars, target in arcs:
                back.moves[target].append((chars, source))
        return back


class _PatternCompiler:
    """Adds one pattern to an automaton by recursive descent."""

    def __init__(self, nfa: _Nfa, pattern: str):
        self.nfa, self.pattern, self.at, self.any_case = nfa, pattern, 0, False

    def compile(self) -> tuple[int, int]:
        ends = self._choice()
        if self.at < len(self.pattern):
            raise ValueError(f"unexpected {self.pattern[self.at]!r} at {self.at} in {self.pattern!r}")
        return ends

    def _next_is(self, text: str) -> bool:
        if self.pattern.startswith(text, self.at):
            self.at += len(text)
            return True
        return False

    def _choice(self) -> tuple[int, int]:
        start, end = self.nfa.state(), self.nfa.state()
        while True:
            first, last = self._sequence()
            self.nfa.free[start].append(first)
            self.nfa.free[last].append(end)
            if not self._next_is("|"):
                return start, end

    def _sequence(self) -> tuple[int, int]:
        start = end = self.nfa.state()
        while self.at < len(self.pattern) and self.pattern[self.at] not in "|)":
            begun = self.at
            first, last = self._atom()
            after = self.at
            if self._next_is("{"):
                digits = self.pattern[self.at : self.pattern.index(",}", self.at)]
                self.at += len(digits) + 2
                resume = self.at
                for _ in range(int(digits) - 1):  # n copies, the last one repeated
                    self.nfa.free[end].append(first)
                    end, self.at = last, begun
                    first, last = self._atom()
                self.at = resume
                self.nfa.free[last].append(first)
            elif after < len(self.pattern) and self.pattern[after] in "?*+":
                self.at += 1
                if self.pattern[after] in "*+":
                    self.nfa.free[last].append(first)
                if self.pattern[after] in "?*":
                    self.nfa.free[first].append(last)
            self.nfa.free[end].append(first)
            end = last
        return start, end

    def _atom(self) -> tuple[int, int]:
        if self._next_is("("):
            before = self.any_case
            self.any_case |= self._next_is("?i:")
            # A state of its own on either side keeps repeats of the group apart from its inside.
            inner = self._choice()
            self.any_case = before
            if not self._next_is(")"):
                raise ValueError(f"missing ) in {self.pattern!r}")
            return inner
        start, end = self.nfa.state(), self.nfa.state()
        self.nfa.moves[start].append((self._characters(), end))
        return start, end

    def _characters(self) -> frozenset[int]:
        if self.pattern[self.at] == "[":
            close = self.pattern.index("]", self.at + 2)
            text = self.pattern[self.at : close + 1]
        else:
            text = re.match(r"\\x[0-9A-Fa-f]{2}|\\?.", self.pattern[self.at :], re.S)[0]
        self.at += len(text)
        one = re.compile(text.encode(), re.S | (re.I if self.any_case else 0))
        return frozenset(b for b in range(256) if one.fullmatch(bytes([b])))


def _closure(nfa: _Nfa, states: set[int]) -> frozenset[int]:
    seen, todo = set(states), list(states)
    while todo:
        for target in nfa.free[todo.pop()]:
            if target not in seen:
                seen.add(target)
                todo.append(target)
    return frozenset(seen)


def _determinise(nfa: _Nfa, starts: set[int], accepts: dict[int, int], anywhere: bool) -> tuple[list[list[int]], list[int]]:
    """Minimal automaton as rows of 256 targets, and each state's accepted rules as bits.

    State 0 is the start; accepting states come last.  ``anywhere`` lets a match
    begin at every byte.
    """
    signature: dict[int, list[int]] = {b: [] for b in range(256)}
    for number, chars in enumerate({chars for arcs in nfa.moves for chars, _ in arcs}):
        for b in chars:
            signature[b].append(number)
    groups: dict[tuple[int, ...], int] = {}
    group_of = np.array([groups.setdefault(tuple(signature[b]), len(groups)) for b in range(256)])
    sample = [int(np.flatnonzero(group_of == g)[0]) for g in range(len(groups))]

    start = _closure(nfa, starts)
    number, order, table = {start: 0}, [start], []
    for state in order:  # grows while it is read
        row = []
        for byte in sample:
            reached = {target for source in state for chars, target in nfa.moves[source] if byte in chars}
            target = _closure(nfa, reached | (starts if anywhere else set()))
            if target not in number:
                number[target] = len(order)
                order.append(target)
            row.append(number[target])
        table.append(row)
    moves = np.array(table)
    accepted = np.array([sum({1 << accepts[x] for x in state if x in accepts}) for state in order])

    # States are equal if they accept alike and lead to equal states: refine until nothing splits.
    label = np.unique(accepted, return_inverse=True)[1]
    while True:
        refined = np.unique(np.column_stack([label, label[moves]]), axis=0, return_inverse=True)[1].ravel()
        if refined.max() == label.max():
            break
        label = refined
    keep = np.unique(label, return_index=True)[1]
    keep = sorted(keep, key=lambda s: (accepted[s] > 0, label[s] != label[0]))
    place = np.empty(len(keep), dtype=int)
    place[label[keep]] = np.arange(len(keep))
    rows = place[label[moves[keep]]][:, group_of]
    return rows.tolist(), accepted[keep].tolist()


class SecretScanner:
    """All rules as one automaton, with a backward automaton per rule for match starts.

    A rule also has a forward automaton of its own, made when first needed.
    """

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        nfa, starts, accepts, self._backward = _Nfa(), set(), {}, []
        for number, rule in enumerate(rules):
            start, end = _PatternCompiler(nfa, rule.pattern).compile()
            starts.add(start)
            accepts[end] = number
            alone = _Nfa()
            start, end = _PatternCompiler(alone, rule.pattern).compile()
            self._backward.append(_determinise(alone.reversed(), {end}, {start: 0}, anywhere=False))
        self._rows, self._accepted = _determinise(nfa, starts, accepts, anywhere=True)
        self._first_accepting = next(i for i, bits in enumerate(self._accepted) if bits)
        self._forward: dict[int, tuple[list[list[int]], list[int]]] = {}

    def _first_end(self, rule: int, data: bytes, lowest: int) -> int:
        """Where the rule first accepts a match that starts at ``lowest`` or later; beyond the data if nowhere."""
        if rule not in self._forward:
            alone = _Nfa()
            start, end = _PatternCompiler(alone, self.rules[rule].pattern).compile()
            self._forward[rule] = _determinise(alone, {start}, {end: 0}, anywhere=True)
        (rows, accepted), state = self._forward[rule], 0
        for position in range(lowest, len(data)):
            state = rows[state][data[position]]
            if accepted[state]:
                return position
        return len(data)

    def _start(self, rule: int, data: bytes, lowest: int, end: int) -> int | None:
        """Leftmost start, from ``lowest`` on, of a match of the rule that ends at ``end``."""
        rows, accepted = self._backward[rule]
        state, found = 0, None
        for position in range(end - 1, lowest - 1, -1):
            following = rows[state][data[position]]
            if following == state == rows[state][0] and not accepted[state]:
                break  # the dead state
            state = following
            if accepted[state]:
                found = position
        return found

    def byte_spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule number, end) in bytes, ordered by start and then by rule."""
        rows, first_accepting, state, hits = self._rows, self._first_accepting, 0, []
        for position, byte in enumerate(data):
            state = rows[state][byte]
            if state >= first_accepting:
                hits.append((position, state))
        if not hits:
            return []
        spans = []
        for number, rule in enumerate(self.rules):
            begun, value, last, free_from, resume = None, 0, -2, 0, 0

            def close(begun=None, value=0, last=0, number=number, rule=rule):
                if last + 1 - begun >= rule.min_length and last + 1 - value >= rule.min_value:
                    spans.append((begun, number, last + 1))

            for position, state in hits:
                if position < resume or not self._accepted[state] >> number & 1:
                    continue
                if begun is not None and position == last + 1:
                    last = position
                    continue
                if begun is not None:
                    close(begun, value, last)
                    free_from = last + 1
                begun = self._start(number, data, free_from, position + 1)
                value = last = position
                if begun is None:  # this match begins inside the one before: go on at the next that doesn't
                    resume = self._first_end(number, data, free_from)
            if begun is not None:
                close(begun, value, last)
        return sorted(spans)

    def spans(self, text: str | None) -> list[tuple[str, int, int]]:
        """(kind, start, end) in code points, ordered by start and then by rule."""
        data = (text or "").encode("utf-8", "surrogatepass")
        found = self.byte_spans(data)
        if not found or len(data) == len(text):
            return [(self.rules[rule].kind, start, end) for start, rule, end in found]
        continues = (np.frombuffer(data, dtype=np.uint8) & 0xC0) == 0x80
        characters = np.concatenate([[0], np.cumsum(~continues)])
        return [(self.rules[rule].kind, int(characters[start]), int(characters[end])) for start, rule, end in found]


@lru_cache(maxsize=4)
def _scanner(rules: tuple[Rule, ...]) -> SecretScanner:
    return SecretScanner(rules)


def secret_spans(text: Column | str, rules: tuple[Rule, ...] = RULES) -> Column:
    """Column of all secrets of a text: array of (kind, start, end), empty for null."""

    @F.arrow_udf(SPANS_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        scanner = _scanner(rules)
        found = [
            [{"kind": kind, "start": start, "end": end} for kind, start, end in scanner.spans(value.as_py())]
            for value in texts
        ]
        return pa.array(found, type=_SPANS_ARROW)

    return find(text)


def redact_secrets(text: Column | str, rules: tuple[Rule, ...] = RULES, mask: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mask``; overlapping spans become one mask, null stays null."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        scanner, cleaned = _scanner(rules), []
        for value in texts:
            value = value.as_py()
            parts, done = [], 0
            for _, start, end in scanner.spans(value):
                if start >= done:
                    parts += [value[done:start], mask]
                done = max(done, end)
            cleaned.append("".join(parts) + value[done:] if parts else value)
        return pa.array(cleaned, type=pa.string())

    return redact(text)
