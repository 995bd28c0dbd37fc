"""Secrets in texts, with parts of one credential linked to each other.

Labelled values, access keys and long hexadecimal strings are reported
wherever they stand.  Logins, service addresses and unlabelled keys are weak
evidence: they are reported only where a part that completes them stands
within reach, found by joining the parts' intervals.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame

from lotline.llm.texts import judge_texts

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "login", "endpoint", "key")

#: Weak parts: who signs in, where, and an unlabelled key of 32 characters or more with letters and digits. A match
#: starts only where its run of characters does and never gives any back, so each text is read once.
_ADDRESS = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOGIN = re.compile(
    r"(?<![A-Za-z0-9_])(?:user(?:name)?|login|client_id|account)\x20?[:=]\x20?[\"']?[A-Za-z0-9._-]{3,}+", re.IGNORECASE | re.ASCII
)
_ENDPOINT = re.compile(r"(?:https?|ftp|postgres|mysql|mongodb|redis|amqp)://[A-Za-z0-9.-]++(?::[0-9]++)?")
_KEY = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}+={0,2}+(?![A-Za-z0-9+/_=-])")
_LETTER, _DIGIT = re.compile("[A-Za-z]"), re.compile("[0-9]")

#: Characters between two parts of one credential, at most; a blank line ends the scope as well.
REACH = 200

Span = tuple[int, int, int]  # start, kind, end


def strong_spans(text: str) -> list[Span]:
    """Spans that need no other part, by start and kind."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _near(parts: list[Span], others: list[Span], breaks: list[int], reach: int) -> list[Span]:
    """The parts with one of ``others`` within reach and no scope's end between: a sorted interval join."""
    if not others:
        return []
    others = sorted(others)
    starts = [s for s, _, _ in others]
    ends = list(accumulate((e for _, _, e in others), max))
    scope = lambda at: bisect_right(breaks, at)
    linked = []
    for part in parts:
        start, _, end = part
        after = bisect_right(starts, start)
        left = after and ends[after - 1] + reach >= start and scope(ends[after - 1] - 1) >= scope(start)
        right = after < len(starts) and starts[after] <= end + reach and scope(starts[after]) == scope(end - 1)
        if left or right:
            linked.append(part)
    return linked


def linked_spans(text: str, strong: list[Span], reach: int = REACH) -> list[Span]:
    """Weak spans that a complementary part confirms.

    A login or an address needs a secret (a labelled value, a hexadecimal
    string or a key); an unlabelled key needs an access key, a login or an
    address.  A long name of a login is no key.
    """

    def weak(pattern: re.Pattern, kind: int, taken: list[Span] = strong) -> list[Span]:
        """Matches that overlap no span taken already."""
        ends, starts = list(accumulate((e for _, _, e in taken), max)), [s for s, _, _ in taken]
        found = [(m.start(), kind, m.end()) for m in pattern.finditer(text)]
        return [x for x in found if not (k := bisect_right(starts, x[2] - 1)) or ends[k - 1] <= x[0]]

    logins = weak(_ADDRESS, 3) if "@" in text else []
    if "=" in text or ":" in text:
        logins = sorted({*logins, *weak(_LOGIN, 3)})
    endpoints = weak(_ENDPOINT, 4) if "://" in text else []
    access = [x for x in strong if x[1] == 1]
    if not (access or logins or endpoints):
        return []
    secrets = [x for x in strong if x[1] != 1]
    keys = [x for x in weak(_KEY, 5, sorted(strong + logins)) if _LETTER.search(text, x[0], x[2]) and _DIGIT.search(text, x[0], x[2])]
    breaks = [m.start() for m in re.finditer(r"\n[ \t\r]*\n", text)]
    keys = _near(keys, access + logins + endpoints, breaks, reach)
    return sorted(_near(logins + endpoints, secrets + keys, breaks, reach) + keys)


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_text(text: str) -> tuple[int, int, int, str, str]:
    strong = strong_spans(text)
    every = sorted(strong + linked_spans(text, strong))
    counts = [sum(kind == k for _, kind, _ in strong) for k in range(3)]
    return (*counts, hashlib.sha256(_joined(strong).encode()).hexdigest(), _joined(every))


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The secrets of each whole text, one row per document.

    Returns ``id_column``, ``n_assign``, ``n_access``, ``n_hex``,
    ``base_sha256`` (of the spans that need no other part) and ``spans``:
    ``kind:start:end`` in characters, end exclusive, by start and kind.

    A null or empty text has none.  Rows are judged one by one, so repeated
    rows give repeated results; further columns are ignored.
    """
    results = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return judge_texts(docs, id_column, text_column, results, scan_text)
