"""Find personal data by fixed patterns and by weak supervision over looser candidates.

Patterns decide e-mail addresses, IP addresses, payment cards and international phone
numbers.  Numbers that look like cards or phones but fail those patterns, and capitalised words
after a known given name, become candidates.  Labelers vote on each candidate: its shape, a
gazetteer (of given names, or of first digits for numbers) and the words before it.
Expectation-maximisation estimates how reliable each labeler is from how often they agree, and
a span classifier learns from the resulting beliefs.
"""

from __future__ import annotations

from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorplan.llm.columns import bound, totals_before
from sensorplan.llm.storage import stored

# Every pattern starts where a run of its characters starts, or where the last match ended, and its
# loops never back up: the matches stay those of the plain pattern, in time linear in the text.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_OCTET = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
CANDIDATE = r"(?<![0-9A-Za-z.+(-])\(?[0-9](?:[ ().-]{0,2}[0-9]){8,18}+(?![0-9A-Za-z])"
CONTEXT = r"(?i)(?:tel|phone|call|fax|mobile|card|visa|account|konto|tarjeta|carte|karte|número|numéro)[^\n]{0,15}$"
LEADING = r"^\(?(?:4|5[1-5]|3[47]|6011|0)"  # first digits of common card issuers, and of national dialling

#: Common given names in English, Spanish, German and French.
GIVEN_NAMES = (
    "Alexander", "Alice", "Andrea", "Andrew", "Anna", "Anne", "Antonio", "Barbara", "Carlos", "Carmen", "Catherine", "Charles", "Christine",
    "Claudia", "Daniel", "David", "Elena", "Elizabeth", "Emma", "Francisco", "François", "Hans", "Heike", "Isabel", "Isabelle", "Jacques",
    "James", "Javier", "Jean", "Jennifer", "John", "Jorge", "José", "Juan", "Julia", "Jürgen", "Karin", "Klaus", "Laura", "Linda", "Lucía",
    "Luis", "Manuel", "Maria", "Marie", "María", "Mary", "Michael", "Michel", "Miguel", "Monika", "Nathalie", "Nicolas", "Olivier", "Patricia",
    "Paul", "Pedro", "Peter", "Philippe", "Pierre", "Robert", "Sabine", "Sarah", "Sophie", "Stefan", "Susan", "Thomas", "Ursula", "William", "Wolfgang",
)
SURNAME = r"\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?"
ADDRESSED = r"(?i)(?:dear|mrs?|ms|dr|name|from|by|regards|herrn?|frau|von|señora?|don|doña|estimad[oa]|madame|monsieur|chère?)[.,:]?\s{1,2}$"
LABELERS = ("shape", "listed", "context")
ROUNDS = 50
SURE = 0.9
TEXT_BLOCK = 4096  # characters


def _luhn(digits: Column) -> Column:
    value = lambda digit, i: F.when(F.pmod(i, F.lit(2)) == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda c: c.cast("int"))
    return F.pmod(F.aggregate(F.transform(numbers, value), F.lit(0), lambda total, n: total + n), F.lit(10)) == 0


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    rules = {"email": F.lit(True), "ip": found.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"), "card": _luhn(digits), "phone": F.length(digits).between(8, 15)}
    return rules.get(kind, F.lit(True))


def _spans(kind: str, pattern: str) -> Column:
    """Where a pattern matches, in code points, with the match and the 24 characters before it.

    Positions come from the lengths of the matches and of the text between them.
    """
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,before:string>>")

    def place(found: Column, gaps: Column, before: Column) -> Column:
        def span(value: Column, i: Column) -> Column:
            start = F.get(before, i) + F.length(F.get(gaps, i))
            return F.struct(
                F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"), F.right(F.get(gaps, i), F.lit(24)).alias("before")
            )

        return F.transform(found, span)

    def placed(found: Column) -> Column:
        sizes = lambda gaps: F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda value, gap: F.length(gap) + F.length(value))
        return bound(F.split(text, pattern, -1), lambda gaps: bound(totals_before(sizes(gaps)), lambda before: place(found, gaps, before)))

    spans = bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) == 0, none).otherwise(placed(found)))
    return F.filter(spans, lambda span: _valid(kind, span["value"]))


def _starts_anew(spans: Column) -> Column:
    """For every span, sorted by start, whether it begins at or after the end of all spans before it.

    That is so if the span begins no earlier than the i-th smallest end, where i spans lie before it.
    """
    ends = F.array_sort(F.transform(spans, lambda span: span["end"]))
    return bound(ends, lambda ends: F.transform(spans, lambda span, i: (i == 0) | (span["start"] >= F.get(ends, i - 1))))


def _apart(candidates: Column, base: Column) -> Column:
    """The candidates that touch no base span and no other candidate before them."""
    fixed = F.transform(base, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(-1).alias("at")))
    numbered = F.transform(candidates, lambda s, i: F.struct(s["start"].alias("start"), s["end"].alias("end"), i.alias("at")))
    free = lambda spans, anew: F.filter(
        F.transform(spans, lambda s, i: F.when(F.get(anew, i) & F.coalesce(F.get(anew, i + 1), F.lit(True)), s["at"]).otherwise(-1)), lambda at: at >= 0
    )
    places = bound(F.array_sort(F.concat(numbered, fixed)), lambda spans: bound(_starts_anew(spans), lambda anew: free(spans, anew)))
    return F.when(F.size(candidates) == 0, candidates).otherwise(F.transform(places, lambda at: F.get(candidates, at)))


def detected(docs: DataFrame, names: tuple[str, ...] = GIVEN_NAMES) -> DataFrame:
    """The columns ``docs``, a struct of the given ones, ``base`` spans (by kind, then start), and ``candidates`` with votes."""
    found = docs.select(
        F.struct(*(docs[name] for name in docs.columns)).alias("docs"),
        docs["text"].alias("text"),
        F.concat(*(_spans(kind, pattern) for kind, pattern in PATTERNS.items())).alias("base"),
    )
    person = rf"(?=[A-Z])(?<!\p{{L}})(?:{'|'.join(names)}) {SURNAME}(?!\p{{L}})"

    def votes(span: Column) -> Column:
        digits, named = F.regexp_replace(span["value"], "[^0-9]", ""), span["kind"] == "name"
        shaped = F.length(digits).isin(10, 16) | span["value"].rlike(r"^\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$") | (named & span["value"].rlike(r" \S{3,}$"))
        return F.struct(
            F.when(named, "name").when(F.length(digits) >= 14, "card").otherwise("phone").alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            shaped.cast("int").alias("shape"),
            (named | span["value"].rlike(LEADING)).cast("int").alias("listed"),
            F.when(named, span["before"].rlike(ADDRESSED)).otherwise(span["before"].rlike(CONTEXT)).cast("int").alias("context"),
            F.length(digits).alias("digits"),
            (~named & span["value"].rlike("[^0-9]")).cast("int").alias("divided"),
        )

    loose = F.concat(_spans("number", CANDIDATE), _spans("name", person))
    return found.withColumn("loose", loose).select("docs", "text", "base", F.transform(_apart(F.col("loose"), F.col("base")), votes).alias("candidates"))


def reliabilities(patterns: list[tuple[tuple[int, ...], int]]) -> dict[tuple[int, ...], float]:
    """The belief that a candidate is personal data for each pattern of votes, by expectation-maximisation.

    ``patterns`` lists distinct votes with their counts: at most two to the power of the number of labelers.
    """
    total = sum(count for _, count in patterns)
    share, hit, false = 0.5, [0.8] * len(LABELERS), [0.2] * len(LABELERS)
    belief: dict[tuple[int, ...], float] = {}
    for _ in range(ROUNDS):
        for votes, _count in patterns:
            yes, no = share, 1 - share
            for vote, h, f in zip(votes, hit, false, strict=True):
                yes, no = yes * (h if vote else 1 - h), no * (f if vote else 1 - f)
            belief[votes] = yes / (yes + no)
        good = sum(belief[votes] * count for votes, count in patterns)
        for k in range(len(LABELERS)):
            fired = sum(belief[votes] * count for votes, count in patterns if votes[k])
            fired_anyway = sum((1 - belief[votes]) * count for votes, count in patterns if votes[k])
            hit[k] = (fired + 4) / (good + 5)
            false[k] = (fired_anyway + 1) / (total - good + 5)
        share = (good + 1) / (total + 2)
    return belief


def span_classifier(found: DataFrame):
    """Train the final classifier; returns a function from a candidate to its probability.

    Votes and features are counted by pattern in Spark; only those few counts are fitted here.
    """
    one = found.select(F.explode("candidates").alias("c")).select("c.*")
    counts = [(tuple(row[:3]), row["digits"], row["divided"], row["count"]) for row in one.groupBy(*LABELERS, "digits", "divided").count().collect()]
    votes: dict[tuple[int, ...], int] = {}
    for pattern, _, _, count in counts:
        votes[pattern] = votes.get(pattern, 0) + count
    belief = reliabilities(sorted(votes.items()))
    good = sum(belief[pattern] * count for pattern, _, _, count in counts)
    total = sum(votes.values())
    weights: dict[tuple[str, int], float] = {}
    for k, name in enumerate((*LABELERS, "digits", "divided")):
        for value in sorted({(*row[0], *row[1:3])[k] for row in counts}):
            rows = [(belief[row[0]], row[3]) for row in counts if (*row[0], *row[1:3])[k] == value]
            yes, no = sum(b * n for b, n in rows), sum((1 - b) * n for b, n in rows)
            weights[name, value] = log((yes + 1) / (good + 2)) - log((no + 1) / (total - good + 2))
    prior = log((good + 1) / (total - good + 1))

    def probability(span: Column) -> Column:
        terms = (F.when(span[name] == value, F.lit(weight)).otherwise(0.0) for (name, value), weight in weights.items())
        return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(prior))))

    return probability


def _found(docs: DataFrame) -> DataFrame:
    """The columns ``docs`` (a struct of the given ones), ``text``, ``base`` and ``added``."""
    found = detected(docs)
    probability = span_classifier(stored(found.select("candidates").where(F.size("candidates") > 0), "candidates"))
    plain = lambda span: F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"))
    added = F.transform(F.filter("candidates", lambda span: probability(span) >= SURE), plain)
    return found.select("docs", "text", F.transform("base", plain).alias("base"), added.alias("added"))


def personal_data(docs: DataFrame) -> DataFrame:
    """Add ``base`` and ``added`` spans of personal data to every document.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive).  Base spans are those of
    the patterns; added ones are candidates that the trained classifier is ``SURE`` of.  They never
    overlap base ones.  Null and empty texts have none.  Own columns ``base`` and ``added`` are replaced.
    """
    own = [F.col("docs").getField(name).alias(name) for name in docs.columns if name not in ("base", "added")]
    return _found(docs).select(*own, "base", "added")


def _masked(text: Column, spans: Column) -> Column:
    """The text with the kind in angle brackets in place of every span; overlapping ones become one.

    The text is first cut into blocks, since reaching a character far into a text takes as long as reading up to it.
    """

    def pieces(spans: Column, blocks: Column) -> Column:
        ends = F.array_sort(F.transform(spans, lambda span: span["end"]))
        first = lambda anew: F.filter(F.transform(spans, lambda _, i: F.when(F.get(anew, i), i).otherwise(-1)), lambda i: i >= 0)

        def cut(start: Column, end: Column) -> Column:
            at = (start / TEXT_BLOCK).cast("int")
            near = F.array_join(F.slice(blocks, at + 1, (end / TEXT_BLOCK).cast("int") - at + 1), "")
            return F.substring(near, start - at * TEXT_BLOCK + 1, end - start)

        def joined(starts: Column, ends: Column) -> Column:
            before = lambda k: F.when(k > 0, F.get(ends, F.get(starts, k) - 1)).otherwise(0)
            middle = F.transform(starts, lambda i, k: F.concat(cut(before(k), F.get(spans, i)["start"]), F.lit("<"), F.get(spans, i)["kind"], F.lit(">")))
            return F.concat(F.array_join(middle, ""), cut(F.get(ends, F.size(ends) - 1), F.length(text)))

        return bound(bound(_starts_anew(spans), first), lambda starts: bound(ends, lambda ends: joined(starts, ends)))

    blocks = F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{TEXT_BLOCK}}}"), F.lit(0))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.when(F.size(spans) == 0, text).otherwise(bound(ordered, lambda spans: bound(blocks, lambda blocks: pieces(spans, blocks))))


def without_personal_data(docs: DataFrame) -> DataFrame:
    """Put the kind in angle brackets, such as ``<email>``, in place of every span found; columns stay as they are."""
    masked = _masked(F.col("text"), F.concat("base", "added"))
    return _found(docs).select(*(masked.alias(name) if name == "text" else F.col("docs").getField(name).alias(name) for name in docs.columns))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in every document of ``documents``."""
    found = personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    order = F.create_map(*(x for k, kind in enumerate((*PATTERNS, "name")) for x in (F.lit(kind), F.lit(k))))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    ranked = F.transform(F.concat("base", "added"), lambda s: F.struct(order[s["kind"]].alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(number(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.array_sort(ranked)).alias("spans"),
    )
