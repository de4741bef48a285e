"""Personal data: exact patterns, and a skip-chain conditional random field that adds what they miss.

The patterns find well-formed e-mail addresses, IP addresses, card numbers and phone numbers.  The
random field then labels what no pattern accepts, such as a phone number repeated without its country
prefix, or the name of a mailbox repeated without its domain.  Its nodes are one document's pattern
matches (labels given), look-alikes and repeated names (labels unknown); neighbours in the text are
linked, and so are distant nodes that repeat the same number or mailbox.  Loopy message passing
spreads labels over these links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_by_value

ship_by_value(__name__)

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)
NONE, UNKNOWN, CUT, NAME = 0, -1, -2, -3

# The possessive quantifiers and look-behinds change no match; they keep long runs linear.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_MAILBOX = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"\+?\(?[0-9](?:[ ().-]{0,3}[0-9]){6,}")
_ADDRESS = re.compile(r"(?<![^\s@])[^\s@]+@[^\s@]+")
_DIGITS = re.compile(r"[^0-9]+")
_WORD = re.compile(r"\S+")
_PIECE = re.compile(r"[A-Za-z0-9]+")
# Digits that one phone number may have; a longer run is split at its white space.
PHONE_DIGITS = 15
# A mailbox is looked for in steps of this many characters to the left of an @.
MAILBOX_STEP = 256
# A look-alike counts as personal data from this probability on.
CERTAINTY = 0.9
FEATURES = 15
# Letters and digits that a mailbox name must have to be looked for, and marks that may part its two pieces.
NAME_LENGTH, NAME_GAPS = 4, (" ", ".", "_", "-")
# Phrases that one in so many texts holds without the mailbox, and at least two, are common words, not names.
COMMON_SHARE, COMMON_TEXTS, COMMON_SLOTS = 1000, 2, 1 << 22


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from each @ outwards."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free:
            low = max(free, start - MAILBOX_STEP)
            step = _MAILBOX.search(text, low, start).start()
            start, whole = step, step == low
            if not whole:
                break
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append((start, domain.end()))
            free = domain.end()
        at = text.find("@", max(at + 1, free))
    return found


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every pattern match; kinds are searched apart and may overlap."""
    spans = [(0, *span) for span in emails(text)]
    if any(d in text for d in "0123456789"):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                spans.append((1, *m.span()))
        for m in _CARD.finditer(text):
            digits = _DIGITS.sub("", m[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                spans.append((2, *m.span()))
        for m in _PHONE.finditer(text) if "+" in text else ():
            if 8 <= len(_DIGITS.sub("", m[0])) <= 15:
                spans.append((3, *m.span()))
    return spans


def split_run(text: str, start: int, stop: int) -> list[tuple[int, int]]:
    """Cut a run of numbers into numbers: long words stand alone, short ones between them join up."""
    parts: list[tuple[int, int]] = []
    alone = True
    for word in _WORD.finditer(text, start, stop):
        long = len(_DIGITS.sub("", word[0])) > PHONE_DIGITS - 3
        if long or alone:
            parts.append(word.span())
        else:
            parts[-1] = (parts[-1][0], word.end())
        alone = long
    return [(s, e) for s, e in parts if len(_DIGITS.sub("", text[s:e])) >= 7]


def look_alikes(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Numbers of seven digits or more, and strings around an @, that no pattern match touches.

    Returned as (UNKNOWN or CUT, start, end); CUT marks parts of a run that was too long for one
    number, which the patterns could not judge.
    """
    found = [(UNKNOWN, *m.span()) for m in _ADDRESS.finditer(text)] if "@" in text else []
    for m in _NUMBER.finditer(text):
        if len(_DIGITS.sub("", m[0])) > PHONE_DIGITS and " " in m[0]:
            found += [(CUT, *part) for part in split_run(text, *m.span())]
        else:
            found.append((UNKNOWN, *m.span()))
    return apart(found, known)


def apart(found: list[tuple[int, int, int]], known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The found spans, in order, that touch neither a known one nor each other."""
    out, busy, k, end = [], sorted((s, e) for _, s, e in known), 0, 0
    for label, start, stop in sorted(found, key=lambda f: f[1:]):
        while k < len(busy) and busy[k][1] <= start:
            k += 1
        if start >= end and (k == len(busy) or busy[k][0] >= stop):
            out.append((label, start, stop))
            end = stop
    return out


def mailbox_name(mailbox: str) -> str:
    """Letters and digits of a mailbox name without its tag; empty if too short or without letters."""
    name = "".join(_PIECE.findall(mailbox.partition("+")[0])).lower()
    return name if len(name) >= NAME_LENGTH and not name.isdigit() else ""


def phrases(text: str) -> list[tuple[str, int, int]]:
    """Words, and pairs of words parted by one mark, as (letters and digits in lower case, start, end)."""
    out, last, begin, end = [], "", 0, -2
    for piece in _PIECE.finditer(text):
        word, start = piece[0].lower(), piece.start()
        if start == end + 1 and text[end] in NAME_GAPS:
            out.append((last + word, begin, piece.end()))
        out.append((word, start, piece.end()))
        last, begin, end = word, start, piece.end()
    return out


def _phrase_times(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many texts hold each phrase without a mailbox of that name, by the phrase's checksum."""
    times = np.zeros(COMMON_SLOTS, np.int64)
    for batch in batches:
        for text in batch["text"]:
            own = {mailbox_name(text[s:e].partition("@")[0]) for s, e in emails(text)}
            held = {p for p, *_ in phrases(text) if len(p) >= NAME_LENGTH} - own
            times[list({crc32(p.encode()) % COMMON_SLOTS for p in held})] += 1
    slots = np.flatnonzero(times)
    for start in range(0, len(slots), 1 << 16):
        part = slots[start : start + (1 << 16)]
        yield pd.DataFrame({"slot": part, "times": times[part]})


def common_phrases(texts: DataFrame) -> np.ndarray:
    """Bitmap over checksums of phrases that many of all texts hold without a mailbox of that name."""
    least = max(COMMON_TEXTS, texts.count() // COMMON_SHARE)
    times = texts.mapInPandas(_phrase_times, "slot long, times long").groupBy("slot").agg(F.sum("times").alias("times"))
    common = np.zeros(COMMON_SLOTS, bool)
    common[[r["slot"] for r in times.where(F.col("times") >= least).select("slot").collect()]] = True
    return np.packbits(common)


def repeated_names(text: str, spans: list[tuple[int, int, int]], common: np.ndarray) -> list[tuple[int, int, int]]:
    """Where the name of a found mailbox stands by itself, as ``sam.lee`` or ``Sam Lee``."""
    names = {mailbox_name(text[s:e].partition("@")[0]) for kind, s, e in spans if kind == 0} - {""}
    slots = {name: crc32(name.encode()) % COMMON_SLOTS for name in names}
    names = {name for name, slot in slots.items() if not common[slot >> 3] >> (7 - (slot & 7)) & 1}
    return [(NAME, s, e) for phrase, s, e in phrases(text) if phrase in names] if names else []


def features(string: str) -> np.ndarray:
    """What a string looks like, leaving out the marks by which the patterns accept it."""
    x = np.zeros(FEATURES)
    digits = _DIGITS.sub("", string)
    x[0] = 1
    if "@" in string:
        x[1] = 1
    elif mailbox_name(string):
        x[14] = 1
    else:
        x[2 + int(np.searchsorted((8, 10, 11, 12, 13, 16, 17, 20), len(digits), side="right"))] = 1
        x[11] = string.count(".") == 3
        x[12] = 16 <= len(digits) <= 19 and luhn(digits)
        x[13] = any(c in string for c in " ()-")
    return x


def identity(string: str) -> str:
    """Key shared by repeats of one number or mailbox: the last nine digits, or the mailbox name."""
    mailbox, at, _ = string.partition("@")
    return mailbox_name(mailbox) or (mailbox.lower() + at if at else _DIGITS.sub("", string)[-9:])


def links(nodes: list[tuple[int, int, int]], text: str) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Chain links between neighbours, and skip links between repeats of one identity.

    Repeats are linked to its first pattern match; without one, each is linked to the one before.
    """
    keys = [identity(text[start:end]) for _, start, end in nodes]
    matched: dict[str, int] = {}
    for i, (label, *_) in enumerate(nodes):
        if label > 0:
            matched.setdefault(keys[i], i)
    last = dict(matched)
    skips = []
    for i, key in enumerate(keys):
        if last.get(key, i) != i:
            skips.append((last[key], i))
        if key not in matched:
            last[key] = i
    return [(i, i + 1) for i in range(len(nodes) - 1)], skips


def _graph(text: str, common: np.ndarray) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Pattern matches, and all nodes in text order as (label, or UNKNOWN or CUT, start, end)."""
    spans = pattern_spans(text)
    free = look_alikes(text, spans)
    nodes = [(kind + 1, s, e) for kind, s, e in spans] + free
    nodes += apart(repeated_names(text, spans, common), nodes)
    return spans, sorted(nodes, key=lambda n: (n[1], n[2], n[0]))


def labelled_nodes(text: str, common: np.ndarray) -> list[tuple[int, ...]]:
    """What the field learns from a text: each labelled node's features, neighbours' labels and own label.

    Look-alikes count as ``none``, unless they repeat a pattern match or were cut from a longer run:
    their label is open, as is that of repeated names.
    """
    _, nodes = _graph(text, common)
    near, far = links(nodes, text)
    repeated = {i for a, b in far for i, j in ((a, b), (b, a)) if nodes[j][0] > 0}
    sums = np.zeros((len(nodes), 2, len(LABELS)), int)
    for which, pairs in enumerate((near, far)):
        for a, b in pairs:
            sums[a, which, max(nodes[b][0], NONE)] += 1
            sums[b, which, max(nodes[a][0], NONE)] += 1
    return [
        (*features(text[start:end]).astype(int).tolist(), *sums[i].ravel().tolist(), max(label, NONE))
        for i, (label, start, end) in enumerate(nodes)
        if label > 0 or (label == UNKNOWN and i not in repeated)
    ]


def learn_weights(texts: DataFrame, common: np.ndarray, steps: int = 600) -> dict[str, np.ndarray]:
    """Fit the field's weights by pseudo-likelihood on all texts, whose pattern matches are the labels.

    Each node is predicted from its own features and its neighbours' labels.  These are small whole
    numbers, so the nodes of all texts are few different ones, which are counted first.  Link weights
    are drawn towards a prior of agreement, so they hold for texts with few repeats too.
    """

    def count_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter(node for text in batch["text"] for node in labelled_nodes(text, common))
            yield pd.DataFrame({"node": [list(node) for node in found], "times": list(found.values())}, dtype=object)

    # every node holds an @ or a digit, or repeats one that does
    nodes = texts.where(F.col("text").rlike("[@0-9]")).mapInPandas(count_nodes, "node array<int>, times long")
    rows = sorted(nodes.groupBy("node").agg(F.sum("times").alias("times")).collect())
    unary, pair, prior = np.zeros((FEATURES, len(LABELS))), np.array([0.0, 4.0]), np.array([0.0, 4.0])
    if rows:
        known = np.array([r["node"] for r in rows], float)
        share = np.array([[r["times"]] for r in rows], float)
        share /= share.sum()
        x, truth = known[:, :FEATURES], np.eye(len(LABELS))[known[:, -1].astype(int)]
        sides = known[:, FEATURES:-1].reshape(len(rows), 2, len(LABELS)).transpose(1, 0, 2)
        for _ in range(steps):
            score = x @ unary + np.tensordot(pair, sides, 1)
            p = np.exp(score - score.max(axis=1, keepdims=True))
            gap = share * (truth - p / p.sum(axis=1, keepdims=True))
            unary += x.T @ gap - 1e-3 * unary
            pair += 0.5 * ((sides * gap).sum(axis=(1, 2)) - 0.05 * (pair - prior))
    return {"unary": unary, "pair": np.maximum(pair, 0), "common": common}


def added_spans(text: str, nodes: list[tuple[int, int, int]], weights: dict[str, np.ndarray], rounds: int = 8) -> list[tuple[int, int, int]]:
    """Look-alikes that loopy message passing labels as personal data with enough certainty."""
    unary = np.zeros((len(nodes), len(LABELS)))
    for i, (label, start, end) in enumerate(nodes):
        if label > 0:
            unary[i] = -50
            unary[i, label] = 0
        else:
            unary[i] = features(text[start:end]) @ weights["unary"]
    near, far = links(nodes, text)
    edges = [(a, b, w) for pairs, w in zip((near, far), weights["pair"]) for a, b in pairs]
    a = np.array([e[k] for k in (0, 1) for e in edges], dtype=int)
    b = np.array([e[k] for k in (1, 0) for e in edges], dtype=int)
    agree = np.exp(np.array([e[2] for e in edges] * 2, dtype=float))[:, None]
    back = np.roll(np.arange(len(a)), len(edges))
    messages = np.zeros((len(a), len(LABELS)))
    for _ in range(rounds):
        belief = unary.copy()
        np.add.at(belief, b, messages)
        out = belief[a] - messages[back]
        p = np.exp(out - out.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        messages = np.log(1 + (agree - 1) * p)
    belief = unary.copy()
    np.add.at(belief, b, messages)
    p = np.exp(belief - belief.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    best = p.argmax(axis=1)
    return [
        (int(best[i]) - 1, start, end)
        for i, (label, start, end) in enumerate(nodes)
        if label < 0 and best[i] != NONE and p[i, best[i]] >= CERTAINTY
    ]


def find_spans(text: str | None, weights: dict[str, np.ndarray]) -> tuple[list, list]:
    """Pattern matches, and all spans: the matches and what the random field adds."""
    text = text or ""
    base, nodes = _graph(text, weights["common"])
    more = added_spans(text, nodes, weights) if any(n[0] < 0 for n in nodes) else []
    return sorted(base), sorted(base + more)


def train(docs: DataFrame, text: str = "text") -> dict[str, np.ndarray]:
    """Weights and common phrases learned from all texts."""
    texts = docs.select(F.col(text).alias("text")).where("text is not null")
    return learn_weights(texts, common_phrases(texts))


def with_personal_data(docs: DataFrame, weights: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Add ``base_spans`` and ``spans``: arrays of (kind, start, end) in code points, end exclusive.

    Both are ordered by kind (email, ip, card, phone), then start.  Null and empty texts have none.
    """
    span = "array<struct<kind:int,start:int,end:int>>"

    @F.pandas_udf(f"base {span}, every {span}")
    def find(texts: pd.Series) -> pd.DataFrame:
        as_rows = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
        return pd.DataFrame([[as_rows(s) for s in find_spans(t, weights)] for t in texts], columns=["base", "every"])

    own = [F.col("own")[c].alias(c) for c in docs.columns if c.lower() not in ("base_spans", "spans")]
    return docs.select(F.struct("*").alias("own"), find(F.col(text)).alias("found")).select(
        *own, F.col("found.base").alias("base_spans"), F.col("found.every").alias("spans")
    )


def span_list(spans: str) -> F.Column:
    """A span array as text: ``kind:start:end`` joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def mask_text(text: str | None, weights: dict[str, np.ndarray]) -> str | None:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    spans = sorted((s, e, k) for k, s, e in find_spans(text, weights)[1])
    if not spans:
        return text
    out, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in ``text`` by ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``.

    ``n_chars``, where the table has it, follows the new text.  All rows and columns stay.
    """
    weights = train(docs, text)

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([mask_text(t, weights) for t in texts], dtype=object)

    masked = docs.withColumn(text, mask(F.col(text)))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return masked
