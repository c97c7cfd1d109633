"""Personal data in texts: strict patterns, and a segment model for the ways in which people write the same things."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from random import Random

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metraz.llm.batches import read, text_slices
from metraz.llm.segment_model import Candidates, SegmentModel

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, so that long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Text that can hold personal data at all.
_TRIGGER = r"[0-9@]|\b[Dd][Oo][Tt]\b"
_TRIGGERS = re.compile(_TRIGGER)
_TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")
_AT_OR_DOT = {"at": "@", "dot": "."}
#: Tokens that an entity has at most.
MOST_TOKENS = 20
_MOST_DIGITS = 19


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def is_card(digits: str) -> bool:
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def is_ip(parts: list[str]) -> bool:
    return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)


def pattern_spans(text: str) -> list[Span]:
    """Spans by strict patterns, leftmost first and without overlaps within a kind; failing matches aren't tried again."""
    out: list[Span] = []
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            out.append(("email", start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    out += [("ip", *m.span()) for m in _IP.finditer(text) if is_ip(m.group().split("."))]
    out += [("card", *m.span()) for m in _CARD.finditer(text) if is_card(digits_of(m.group()))]
    return out + [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits_of(m.group())) <= 15]


def token_runs(text: str) -> Iterator[list[tuple[str, int, int]]]:
    """Runs of tokens that can belong together and hold a digit, an at sign or the word ``dot``.

    A run goes on over white space between two tokens that aren't words, around
    ``at`` and ``dot``, and outside of brackets; ordinary prose ends it.
    """
    done = 0
    for trigger in _TRIGGERS.finditer(text):
        if trigger.start() < done:
            continue
        start = trigger.start()
        while start > done and (not text[start - 1].isspace() or _goes_on(text, start, done)):
            start -= 1
        run: list[tuple[str, int, int]] = []
        for m in _TOKEN.finditer(text, start):
            if run and m.start() > run[-1][2] and not _joined(run[-1][0], m.group()):
                break
            run.append((m.group(), *m.span()))
        done = max(run[-1][2] if run else 0, trigger.end())
        yield run


def _joined(left: str, right: str) -> bool:
    return (left.lower() in _AT_OR_DOT or right.lower() in _AT_OR_DOT or left in ")]}" or right in "([{"
            or not (left.isalpha() or right.isalpha()))


def _goes_on(text: str, start: int, low: int) -> bool:
    """Whether the white space that ends before ``start`` lies inside a run."""
    right = _TOKEN.match(text, start)
    end = start
    while end > low and text[end - 1].isspace():
        end -= 1
    begin = end
    while begin > low and end - begin < 64 and text[begin - 1].isalnum():
        begin -= 1
    left = text[begin:end] or text[end - 1:end]
    return end > low and right is not None and _joined(left, right.group())


def shape_codes(run: list[tuple[str, int, int]]) -> list[str]:
    """Each token as digits of the same number, ``a`` for letters, ``x`` for a mixture, or the mark itself."""
    out = []
    for token, _, _ in run:
        if token.isascii() and token.isdigit():
            out.append("9" * min(len(token), 20))
        elif token.lower() in _AT_OR_DOT:
            out.append(f"<{_AT_OR_DOT[token.lower()]}>")
        else:
            out.append("a" if token.isalpha() else "x" if token.isalnum() else token)
    return out


def candidates(run: list[tuple[str, int, int]]) -> Candidates:
    """Spans of a run that can be an entity, each with its shape, checks of its digits and the marks beside it."""
    codes = shape_codes(run)
    gaps = [a[2] < b[1] for a, b in zip(run, run[1:])] + [True]
    out: Candidates = []
    for first, code in enumerate(codes):
        if not (code[0] in "9ax+(") or (first and not gaps[first - 1] and codes[first - 1][0] in "9ax"):
            continue
        shape, digits, parts, at = "", "", [], False
        for last in range(first, min(first + MOST_TOKENS, len(run))):
            code = codes[last]
            shape += code
            at = at or "@" in code
            if code[0] == "9":
                digits += run[last][0][:_MOST_DIGITS + 1]
                parts.append(run[last][0])
            if len(digits) > _MOST_DIGITS and not at:
                break
            if code[0] in "9ax" and (at or (len(digits) > 3 and codes[first][0] not in "ax")):
                left = "" if not first or gaps[first - 1] else codes[first - 1]
                right = "" if gaps[last] else codes[last + 1]
                out.append((first, last + 1, (shape, is_card(digits), is_ip(parts), left, right)))
            shape += " " * gaps[last]
    return out


def span_features(key: tuple[str, bool, bool, str, str]) -> list[str]:
    """Features of a whole span: its shape in several degrees of detail, its digits and what stands right beside it."""
    shape, card, ip, left, right = key
    groups = re.findall("9+", shape)
    coarse = re.sub("9+", "9", shape)
    marks = "".join(sorted(set(re.sub(r"[9ax]|<.>", "", shape))))
    words = re.sub("[ax](?:[.-][ax9])*", "w", re.sub(r"\s*(?:[(\[{]\s*)?<(.)>(?:\s*[)\]}])?\s*", r"\1", coarse))
    digits = sum(map(len, groups))
    return ["any", f"shape {shape}", f"coarse {coarse}", f"words {words}", f"marks {marks}", f"digits {digits}",
            f"groups {len(groups)}", f"checks {card} {ip} {len(groups)}", f"ends {shape[0]} {shape[-1]}",
            f"at {shape.count('@')} {'.' in shape.rpartition('@')[2]}", f"left {left[:1]}", f"right {right[:1]}",
            f"sizes {' '.join(str(len(g)) for g in groups[-3:])} {digits > 8}"]


def rewritten(kind: str, found: str, rng: Random) -> str:
    """The same address or number as people write it where a strict pattern misses it."""
    if kind == "email":
        local, _, domain = found.partition("@")
        at, dot = rng.choice([(" @ ", "."), ("(at)", "."), (" (at) ", "."), ("[at]", "[dot]"), (" at ", " dot "), (" [at] ", " [dot] "),
                              (" (at) ", " (dot) "), (" AT ", " DOT ")])
        return local + at + domain.replace(".", dot)
    groups = re.findall("[0-9]+", found)
    if kind == "ip":
        return rng.choice(["[.]", " . ", "(.)", "[dot]"]).join(groups)
    if kind == "card":
        digits = "".join(groups)
        return rng.choice([".", "/", " - ", "_"]).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    digits = "".join(groups)[-10:]
    return rng.choice(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}", "({}) {} {}", "0{}/{} {}", "00{} {} {}"]).format(
        digits[:-7], digits[-7:-4], digits[-4:])


def harmless(rng: Random) -> str:
    """Figures that are nobody's data: dates, times, amounts, versions, ranges, sections and plain numbers."""
    def n(low: int, high: int) -> int:
        return rng.randint(low, high)
    return rng.choice([
        f"{n(1900, 2030)}-{n(1, 12):02}-{n(1, 28):02}", f"{n(1, 28)}.{n(1, 12)}.{n(1900, 2030)}", f"{n(1, 12)}/{n(1, 28)}/{n(1900, 2030)}",
        f"{n(0, 23):02}:{n(0, 59):02}:{n(0, 59):02}", f"{n(1, 999)},{n(0, 999):03},{n(0, 999):03}", f"{n(1, 9)}.{n(0, 999):03}.{n(0, 999):03}",
        f"{n(1, 9)}.{n(0, 20)}.{n(0, 99)}", f"{n(1900, 2000)}-{n(2001, 2030)}", f"{n(1, 99)} ({n(1, 9)}) {n(1, 99)}", f"{n(1, 99)} {n(1, 99)} {n(1, 999)}",
        f"{n(1900, 2030)}-{n(1, 12):02}-{n(1, 28):02} {n(0, 23):02}:{n(0, 59):02}", str(n(10 ** 4, 10 ** 12)), f"{n(0, 99)}.{n(0, 99)}%",
        f"{n(1000, 9999)} {n(1000, 9999)}", f"at {n(1, 12)} dot {n(1, 9)}", f"{rng.getrandbits(80):x}"])


def labelled_run(before: str, entity: str, after: str, kind: str | None) -> tuple[int, Candidates, set]:
    """A run to learn from: the one that holds ``entity`` between the texts around it."""
    text, start = f"{before} {entity} {after}", len(before) + 1
    for run in token_runs(text):
        if run and run[0][1] < start + len(entity) and run[-1][2] > start:
            inside = [i for i, t in enumerate(run) if t[1] >= start and t[2] <= start + len(entity)]
            label = {(inside[0], inside[-1] + 1, KINDS.index(kind) + 1)} if kind and inside else set()
            found = candidates(run)
            return len(run), found, label & {(a, b, label_of) for a, b, _ in found for label_of in range(1, len(KINDS) + 1)}
    return 0, [], set()


def learn_model(docs: DataFrame, examples: int = 150, text_col: str = "text") -> SegmentModel | None:
    """A segment model learned from the strict patterns' finds in ``docs``, as written and rewritten, and from harmless figures.

    At most ``examples`` finds of each kind reach the driver, picked by a hash of
    their text and surroundings. Numbers that fail a check count as harmless.
    None without any find.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = part["text"].filter(pc.match_substring_regex(part["text"], "[0-9@]")).to_pylist()
            rows = [(kind, t[max(0, s - 40):s], t[s:e], t[e:e + 40]) for t in texts for kind, s, e in pattern_spans(t)]
            rows += [("none", t[max(0, m.start() - 40):m.start()], m.group(), t[m.end():m.end() + 40])
                     for t in texts for m in _CARD.finditer(t) if 13 <= len(digits_of(m.group())) <= 19 and not is_card(digits_of(m.group()))]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in (zip(*rows) if rows else [()] * 4)],
                                             ["kind", "before", "found", "after"])

    rows = docs.select(F.col(text_col).alias("text")).filter("text is not null").mapInArrow(
        found, "kind string, before string, found string, after string").filter(F.length("found") < 80)
    order = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("before", "found", "after"), "before", "found", "after"))
    picked = [tuple(r)[:4] for r in rows.withColumn("place", order).filter(F.col("place") <= examples).collect()]
    if not any(kind in KINDS for kind, *_ in picked):
        return None
    rng = Random(1)
    runs = []
    for kind, before, text, after in sorted(picked):
        real = kind if kind in KINDS else None
        runs.append(labelled_run(before, text, after, real))
        for _ in range(3 if real else 0):
            runs.append(labelled_run(before, rewritten(kind, text, rng), after, kind))
        runs += [labelled_run(before, harmless(rng), after, None) for _ in range(3)]
    return SegmentModel(span_features, len(KINDS) + 1).fit([r for r in runs if r[1]])


def find_spans(text: str, model: SegmentModel | None) -> list[tuple[str, int, int, bool]]:
    """All spans of a text by kind and start; the last entry tells whether a strict pattern found it.

    Spans of the model stand where no pattern found anything.
    """
    strict = pattern_spans(text)
    out = [(*span, True) for span in strict]
    if model:
        taken = sorted(span[1:] for span in strict)
        reach = list(accumulate((end for _, end in taken), max))
        for run in token_runs(text):
            for first, after, label in model.decode(len(run), candidates(run)):
                start, end = run[first][1], run[after - 1][2]
                before = bisect_left(taken, (end,))
                if not before or reach[before - 1] <= start:
                    out.append((KINDS[label - 1], start, end, False))
    return sorted(out, key=lambda span: (KINDS.index(span[0]), *span[1:]))


def find_personal_data(docs: DataFrame, model: SegmentModel | None = None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id`` and ``spans``, the emails, IP addresses, cards and phone numbers of its text.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive) and
    ``strict``: found by a pattern rather than by the model. Spans are ordered by
    kind, as in ``KINDS``, then start. Null and empty texts have none. Every row
    gives one row, repeated and null ids too; other columns of ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_())]))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            some = pc.fill_null(pc.match_substring_regex(part["text"], _TRIGGER), False)
            texts = iter(part["text"].filter(some))
            spans = [[dict(zip(("kind", "start", "end", "strict"), s)) for s in find_spans(next(texts).as_py(), shared.value)] if t else []
                     for t in some.to_pylist()]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(found, "doc_id long, spans array<struct<kind: string, start: long, end: long, strict: boolean>>"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the strict finds, and all spans as ``kind:start:end``."""
    docs = read(spark, root, "documents")
    strict = F.filter("spans", lambda s: s["strict"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(docs, learn_model(docs)).select(
        "doc_id", *map(number, KINDS), F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
