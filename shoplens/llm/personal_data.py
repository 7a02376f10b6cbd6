"""Find and mask personal data: fixed rules first, then a tagger for spellings the rules miss."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from shoplens.llm.tagger import CharacterTagger

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

#: Texts that the tagger learns from, at most, each cut to SNIPPET characters around its first digit or at sign.
TRAINING_TEXTS = 600
SNIPPET = 160
STEPS, BATCH = 300, 48

#: Windows overlap by half; a place takes its scores from the window in whose middle half it lies.
WINDOW = 80

# Each pattern takes a whole run of characters at once, so that a long run without a match is read only once.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]++(\.[0-9]+\.[0-9]+\.[0-9]+)?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_SIGN = re.compile(r"[0-9@]")


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _is_card(text: str) -> bool:
    """12 to 19 digits whose Luhn sum, doubling every second digit from the right, ends in 0."""
    digits = _digits(text)
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]] if len(digits) <= 19 else []
    return 12 <= len(digits) <= 19 and (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def rule_spans(text: str) -> list[Span]:
    """Spans found by the fixed rules: leftmost, not overlapping within a kind, by start and kind."""
    found: list[Span] = []
    if "@" in text:
        found += [("email", *m.span()) for m in _EMAIL.finditer(text) if m[1]]
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if m[1] and _is_ip(m[0])]
        found += [("card", *m.span()) for m in _CARD.finditer(text) if _is_card(m[0])]
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if _is_phone(m[0])]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


#: Characters that have a class of their own; digits, ASCII letters, other letters and the rest share one each.
_OWN = "@.-+() _%:/\n\"'$#,"
_PAD, _DIGITS, _LETTERS, _OTHER_LETTERS, _REST = range(5)
_CLASSES = 5 + len(_OWN)
_CLASS_OF = np.full(128, _REST, np.int8)
_CLASS_OF[[ord(c) for c in _OWN]] = np.arange(5, _CLASSES)
_CLASS_OF[48:58] = _DIGITS
_CLASS_OF[65:91] = _CLASS_OF[97:123] = _LETTERS


def _classes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, _CLASS_OF[np.minimum(points, 127)], _OTHER_LETTERS)


#: Spellings of personal data to learn besides those in the corpus: 9 is a digit, a is a run of letters.
SPELLINGS = {
    "email": ("a@a.a", "a.99@a9.a.a", "a_a@a.a", "a99@a-a.a", "a.a+a@a.a.a"),
    "ip": ("9.99.999.99", "99.999.99.999", "999.999.9.9", "999.999.999.999"),
    "card": ("9999999999999999", "9999 9999 9999 9999", "9999-9999-9999-9999", "9999.9999.9999.9999", "9999 999999 99999", "9999/9999/9999/9999"),
    "phone": ("+9 (999) 999-9999", "(999) 999-9999", "999-999-9999", "999.999.9999", "+99 99 9999 9999", "(999)999-9999", "+999999999999", "9-999-999-9999"),
}
#: Strings with digits or at signs that are no personal data.
OTHER_SPELLINGS = (
    "9.9", "a9.9.9", "9999-99-99", "99.99.9999", "9999-99-99 99:99:99", "99:99", "$9,999.99", "99%", "9999", "9", "#99999", "99999999",
    "999-9-999-99999-9", "9a99a9a99999a9a9a99a9a99a9999a9a", '"99a9a9a99a9999a9a99a9a9a9a999a"', "a99", "99/99/99", "@a", "a@a", "9.9-9.9", "99,999,999", "9999999999",
)


def _spelled(rng: np.random.Generator, pattern: str) -> str:
    return "".join("a" * rng.integers(1, 9 if len(pattern) < 20 else 3) if c == "a" else c for c in pattern)


def _tags(length: int, spans: Sequence[Span]) -> np.ndarray:
    """0 outside; 1 + 2 k where a span of kind k begins, 2 + 2 k inside it."""
    tags = np.zeros(length, np.int64)
    for kind, start, end in spans:
        tags[start:end] = 2 + 2 * KINDS.index(kind)
        tags[start] -= 1
    return tags


def train_tagger(snippets: Sequence[str]) -> CharacterTagger:
    """Learn from the spans that the rules find in ``snippets``, and from spellings set between their words."""
    rng = np.random.default_rng(11)
    labelled = [(s, rule_spans(s)) for s in snippets]
    plain = [s for s, spans in labelled if not spans] + [_SIGN.sub("", s) for s in snippets] + ["a a, a a. a"]

    def example() -> tuple[np.ndarray, np.ndarray]:
        if labelled and rng.random() < 0.3:
            text, spans = labelled[rng.integers(len(labelled))]
        else:
            before, after = (plain[rng.integers(len(plain))] for _ in range(2))
            before, after = before[: rng.integers(0, 60)].rpartition(" ")[0], after[rng.integers(0, 40) :].partition(" ")[2]
            kind = (*KINDS, None, None, None)[rng.integers(7)]
            pattern = rng.choice(SPELLINGS[kind] if kind else OTHER_SPELLINGS)
            inside = _spelled(rng, str(pattern))
            before += rng.choice([" ", " ", "\n", " ("]) if before else ""
            text = before + inside + rng.choice([" ", " ", ". ", ", ", "\n", "*** "]) + after
            spans = [(kind, len(before), len(before) + len(inside))] if kind else rule_spans(text)
        at = rng.integers(0, max(1, len(text) - WINDOW + 1))
        x, y = np.full(WINDOW, _PAD), np.zeros(WINDOW, np.int64)
        part = slice(at, at + WINDOW)
        classes, tags = _classes(text)[part], _tags(len(text), spans)[part]
        x[: len(classes)], y[: len(tags)] = classes, tags
        return x, y

    tagger = CharacterTagger(_CLASSES, 1 + 2 * len(KINDS))
    tagger.fit(lambda _: tuple(map(np.stack, zip(*(example() for _ in range(BATCH))))), STEPS)
    return tagger


def _open_regions(text: str, spans: Sequence[Span]) -> list[tuple[int, int]]:
    """Stretches around digits and at signs outside the given spans; no personal data lies elsewhere."""
    regions: list[tuple[int, int]] = []
    taken = sorted((start, end) for _, start, end in spans)
    k = 0
    for sign in _SIGN.finditer(text):
        at = sign.start()
        while k < len(taken) and taken[k][1] <= at:
            k += 1
        if k < len(taken) and taken[k][0] <= at:
            continue
        start, end = max(0, at - WINDOW // 2), min(len(text), at + WINDOW // 2)
        if regions and start <= regions[-1][1]:
            regions[-1] = regions[-1][0], end
        else:
            regions.append((start, end))
    return regions


def _region_scores(tagger: CharacterTagger, classes: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Tag scores of whole regions from overlapping windows."""
    half, quarter = WINDOW // 2, WINDOW // 4
    counts = [max(1, -(-(len(c) - half) // half)) for c in classes]
    windows = np.full((sum(counts), WINDOW), _PAD)
    at = 0
    for region, n in zip(classes, counts):
        for k in range(n):
            part = region[k * half : k * half + WINDOW]
            windows[at + k, : len(part)] = part
        at += n
    scores = np.concatenate([tagger.emissions(windows[i : i + 2048]) for i in range(0, len(windows), 2048)])
    merged, at = [], 0
    for region, n in zip(classes, counts):
        own = scores[at : at + n]
        parts = [own[k, (quarter if k else 0) : (quarter + half if k < n - 1 else WINDOW)] for k in range(n)]
        merged.append(np.concatenate(parts)[: len(region)])
        at += n
    return merged


def _decoded(tagger: CharacterTagger, scores: list[np.ndarray]) -> list[np.ndarray]:
    """The best tags over each whole region; regions of like length are decoded together."""
    tags: list[np.ndarray] = [np.empty(0)] * len(scores)
    order = sorted(range(len(scores)), key=lambda k: len(scores[k]))
    while order:
        longest = len(scores[order[-1]])
        group = [order.pop() for _ in range(min(len(order), max(1, 200_000 // longest)))]
        padded = np.zeros((len(group), longest, scores[0].shape[1]), np.float32)
        padded[:, :, 1:] = -50
        for row, k in enumerate(group):
            padded[row, : len(scores[k])] = scores[k]
        for k, found in zip(group, tagger.best_tags(padded)):
            tags[k] = found[: len(scores[k])]
    return tags


def _is_valid(kind: str, text: str) -> bool:
    """Whether a tagged span can be what its tag says, with the same checks as the rules."""
    if kind == "email":
        return re.fullmatch(r"[^\s@]+\s?@\s?[^\s@]+\.[^\s@]*[^\W\d_]", text) is not None
    if kind == "ip":
        return text.count(".") == 3 and re.fullmatch(r"[0-9.]+", text) is not None and all(text.split(".")) and _is_ip(text)
    return _is_card(text) if kind == "card" else _is_phone(text)


def tagged_spans(tagger: CharacterTagger, texts: Sequence[str], known: Sequence[Sequence[Span]]) -> list[list[Span]]:
    """Spans that the tagger adds to ``known``: valid, whole words, and apart from all known ones."""
    places = [(row, *region) for row, text in enumerate(texts) for region in _open_regions(text, known[row])]
    added: list[list[Span]] = [[] for _ in texts]
    if not places:
        return added
    scores = _region_scores(tagger, [_classes(texts[row][start:end]) for row, start, end in places])
    for (row, first, _), tags in zip(places, _decoded(tagger, scores)):
        text = texts[row]
        for begin in np.flatnonzero(tags % 2 == 1):
            kind, end = KINDS[int(tags[begin]) // 2], begin + 1
            while end < len(tags) and tags[end] == tags[begin] + 1:
                end += 1
            start, stop = first + int(begin), first + int(end)
            whole = not (text[start - 1 : start].isalnum() or text[stop : stop + 1].isalnum())
            free = all(stop <= a or b <= start for _, a, b in known[row])
            if whole and free and _is_valid(kind, text[start:stop]):
                added[row].append((kind, start, stop))
    return added


def learn_tagger(documents: DataFrame) -> CharacterTagger:
    """Train on snippets of at most ``TRAINING_TEXTS`` documents with a digit or an at sign.

    Snippets are dealt to so many slots by hash, and each slot keeps one.
    """
    text = F.col("text").cast("string")
    at = F.regexp_instr(text, F.lit("[0-9@]"))
    snippet = F.substring(text, F.greatest(F.lit(1), at - SNIPPET // 2), F.lit(SNIPPET))
    slot = F.pmod(F.xxhash64("snippet", F.lit(1)), F.lit(TRAINING_TEXTS)).alias("slot")
    chosen = documents.where(text.rlike("[0-9@]")).select(snippet.alias("snippet")).groupBy(slot).agg(F.min_by("snippet", F.xxhash64("snippet")).alias("snippet"))
    return train_tagger([row.snippet for row in sorted(chosen.collect())])


SPANS = "array<struct<kind string, start int, end int>>"


def _arrow_spans(rows: Sequence[Sequence[Span]]) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in row] for row in rows], kind)


def _found(tagger: CharacterTagger, texts: list[str]) -> tuple[list[list[Span]], list[list[Span]]]:
    """Spans of the rules, and those with what the tagger adds."""
    rules = [rule_spans(text) for text in texts]
    added = tagged_spans(tagger, texts, rules)
    order = lambda span: (span[1], KINDS.index(span[0]))
    return rules, [sorted([*a, *b], key=order) for a, b in zip(rules, added)]


def find_personal_data(documents: DataFrame, tagger: CharacterTagger | None = None) -> DataFrame:
    """Personal data in every whole text.

    Returns for each row ``doc_id``, ``rule_spans`` and ``spans``: kind, start
    and end (exclusive) in characters, by start.  ``spans`` holds those of the
    rules and what the tagger adds.  The tagger is trained on the documents
    unless one is given.  A null text counts as empty and has no spans.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tagger or learn_tagger(documents))

    @F.arrow_udf(f"rules {SPANS}, spans {SPANS}")
    def found(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            rules, spans = _found(shared.value, [text or "" for text in column.to_pylist()])
            yield pa.StructArray.from_arrays([_arrow_spans(rules), _arrow_spans(spans)], ["rules", "spans"])

    rows = documents.select("doc_id", found(F.col("text").cast("string")).alias("found"))
    return rows.select("doc_id", F.col("found.rules").alias("rule_spans"), F.col("found.spans").alias("spans"))


def masked(text: str, spans: Sequence[Span]) -> str:
    """``text`` with every span replaced by its kind in angle brackets; overlapping ones become one."""
    parts, end = [], 0
    for kind, start, stop in spans:
        if start >= end:
            parts += [text[end:start], f"<{kind}>"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def without_personal_data(documents: DataFrame, tagger: CharacterTagger | None = None) -> Column:
    """The column ``text`` with personal data masked; a null text stays null."""
    shared = documents.sparkSession.sparkContext.broadcast(tagger or learn_tagger(documents))

    @F.arrow_udf("string")
    def mask(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            texts = column.to_pylist()
            _, spans = _found(shared.value, [text or "" for text in texts])
            yield pa.array([text if text is None else masked(text, own) for text, own in zip(texts, spans)], pa.string())

    return mask(F.col("text").cast("string"))
