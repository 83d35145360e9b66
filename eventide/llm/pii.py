"""Finding personal data by its form, and more of it by its context.

Emails, IP addresses, card and phone numbers of a known form are the seeds.
The words around the seeds are patterns. Patterns and the identifiers they
surround make a graph: a pattern is as good as the share of its identifiers
that are known to be of a kind, and an identifier is as likely of that kind as
its best pattern says. This goes on until no new pattern is good; identifiers that
good patterns surround count as personal data too, whatever their form.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.arrow import free_name, map_batches, stored

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
MARK = re.compile("[0-9@]")
#: A pattern needs so many different known identifiers, and such a share of all it surrounds.
MIN_SUPPORT, MIN_SCORE = 3, 0.8


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost email addresses, in time proportional to the text."""
    found, low, at = [], 0, text.find("@")
    while at >= 0:
        start = low + len(text[low:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end()))
        low = domain.end() if domain else at + 1
        at = text.find("@", low)
    return found


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of the known forms, by start and then kind."""
    found = [(a, b, "email") for a, b in emails(text)]
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                found.append((*m.span(), "ip"))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), "card"))
        for m in PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def unknown_spans(text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int, None]]:
    """Other words with a digit or an at sign, and whole runs of words with digits, without punctuation at their end."""
    found, runs, at, known = [], [[]], 0, sorted(known)
    for word in WORD.finditer(text):
        while at < len(known) and known[at][1] <= word.start():
            at += 1
        free = at == len(known) or known[at][0] >= word.end()
        if free and MARK.search(word[0]):
            found.append((word.start(), word.start() + len(word[0].rstrip(".,;:!?)")), None))
            if DIGIT.search(word[0]):
                runs[-1].append(found[-1])
                if word[0][-1] in ".,;:!?":
                    runs.append([])
                continue
        if runs[-1] and (not free or word[0].strip("-/()+")):  # signs between digits don't end a run
            runs.append([])
    return found + [(run[0][0], run[-1][1], None) for run in runs if len(run) > 1]


def contexts(text: str, spans: list[tuple]) -> list[tuple[str | None, str | None]]:
    """The patterns of each span: the word before it, and that with the word after it; digits count as equal.

    White space of any length may lie between. Spans within a word have no patterns.
    """
    words = [m.span() for m in WORD.finditer(text)] if spans else []
    starting, ending = ({w[side]: i for i, w in enumerate(words)} for side in range(2))

    def word(i: int) -> str:
        return DIGIT.sub("0", text[slice(*words[i])].lower())

    found = []
    for start, end, _ in spans:
        first, last = starting.get(start), ending.get(end)
        left = f"{word(first - 1)} _" if first else None
        found.append((left, f"{left} {word(last + 1)}" if left and last is not None and last + 1 < len(words) else None))
    return found


def mentions(docs: DataFrame) -> DataFrame:
    """Per document, its known spans and other possible identifiers: doc_id and arrays with an item for each."""

    def step(columns):
        rows = []
        for text in columns["text"].to_pylist():
            text = text or ""
            known = known_spans(text)
            spans = known + (unknown_spans(text, known) if MARK.search(text) else [])
            around = contexts(text, spans)
            values = [text[a:b].lower() for a, b, _ in spans]
            rows.append((*([s[i] for s in spans] for i in range(3)), values, *([c[i] for c in around] for i in range(2))))
        return {"doc_id": columns["doc_id"]} | dict(zip(list(kinds)[1:], zip(*rows)))

    kinds = {"doc_id": "bigint", "start": "array<int>", "end": "array<int>", "kind": "array<string>"}
    kinds |= {"value": "array<string>", "before": "array<string>", "around": "array<string>"}
    return map_batches(docs.select("doc_id", "text"), lambda: step, kinds)


def score_identifiers(single: DataFrame) -> DataFrame:
    """Identifiers that good patterns surround: value, kind, score.

    ``single`` has a row per mention: value, kind (null if unknown) and its
    patterns before and around. Copies of a text add nothing, since patterns
    count different identifiers.
    """
    # The word before a run counts the run's first word already; only unknown runs have white space.
    run = F.col("kind").isNull() & F.col("value").rlike(r"[\x20\x09-\x0D]")
    sides = F.array(F.struct(F.col("before").alias("pattern"), (~run).alias("counts")), F.struct(F.col("around").alias("pattern"), F.lit(True).alias("counts")))
    edges = single.select("value", F.inline(sides)).where("pattern is not null")
    edges = stored(edges.groupBy("value", "pattern").agg(F.max("counts").alias("counts")))
    counted = edges.where("counts")
    sizes = counted.groupBy("pattern").agg(F.count("*").alias("size"))
    known = stored(single.where("kind is not null").select("value", "kind", F.lit(1.0).alias("score")).distinct())
    scores, before = known, 0
    while True:
        good = counted.join(scores, "value").groupBy("pattern", "kind").agg(F.sum("score").alias("sum"), F.count("*").alias("n"))
        good = good.where(F.col("n") >= MIN_SUPPORT).join(sizes, "pattern")
        good = stored(good.select("pattern", "kind", (F.col("sum") / F.col("size")).alias("score")).where(F.col("score") >= MIN_SCORE))
        now = good.count()
        if now == before:  # scores only rise, so good patterns stay good
            break
        before = now
        new = edges.join(good, "pattern").groupBy("value", "kind").agg(F.max("score").alias("score"))
        scores = stored(known.unionAll(new.join(known, "value", "left_anti")))
    best = F.max_by("kind", F.struct("score", "kind"))
    return scores.join(known, "value", "left_anti").groupBy("value").agg(best.alias("kind"), F.max("score").alias("score"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every document's personal data: doc_id and ``spans``.

    A span has start and end (in code points, end exclusive), rank (of its
    kind in ``KINDS``), kind and ``known``: whether its form gave it away, not
    its context. Spans are sorted by start and kind. Null texts count as empty,
    repeated rows give repeated results, and an empty table gives no rows.
    """
    found = stored(mentions(docs).withColumn("row", F.monotonically_increasing_id()))
    items = F.arrays_zip("start", "end", "kind", "value", "before", "around")
    single = found.where(F.size("start") > 0).select("row", F.explode(items).alias("m")).select("row", "m.*")
    discovered = single.where("kind is null").drop("kind").join(score_identifiers(single), "value")

    def span(start, end, kind, known: bool):
        rank = F.array_position(F.array(*map(F.lit, KINDS)), kind).cast("int")
        return F.struct(start.alias("start"), end.alias("end"), rank.alias("rank"), kind.alias("kind"), F.lit(known).alias("known"))

    more = discovered.groupBy("row").agg(F.collect_list(span(F.col("start"), F.col("end"), F.col("kind"), False)).alias("more"))
    own = F.filter(F.arrays_zip("start", "end", "kind"), lambda m: m["kind"].isNotNull())
    own = F.transform(own, lambda m: span(m["start"], m["end"], m["kind"], True))
    joined = found.select("row", "doc_id", own.alias("own")).join(more, "row", "left")
    spans = F.concat("own", F.coalesce("more", F.slice("own", 1, 0)))
    order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"], s["known"])))
    return joined.select("doc_id", order.alias("spans"))


def mask(docs: DataFrame) -> DataFrame:
    """The documents with each personal span replaced by its kind in brackets, as in ``[email]``.

    All other columns stay as they are, whatever their names. Repeated rows are
    masked alike, null texts stay null, and an empty table gives no rows.
    """
    names = docs.columns
    marks = [free_name(n, names) for n in ("_start", "_end", "_kind")]
    found = find_personal_data(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id"])
    found = found.select("doc_id", *(F.col(f"spans.{c}").alias(n) for c, n in zip(("start", "end", "kind"), marks)))

    def run(batches):
        for batch in batches:
            texts = []
            for text, *spans in zip(*(batch.column(c).to_pylist() for c in ("text", *marks))):
                parts, at = [], 0
                for a, b, kind in zip(*(x or [] for x in spans)):
                    if a >= at:
                        parts += [text[at:a], f"[{kind}]"]
                    at = max(at, b)
                texts.append("".join([*parts, text[at:]]) if at else text)
            columns = {n: batch.column(n) for n in names} | {"text": pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=names)

    return docs.join(found, "doc_id", "left").mapInArrow(run, docs.schema)
