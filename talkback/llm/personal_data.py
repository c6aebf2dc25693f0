"""Personal data: patterns for addresses and numbers, and terms that reveal them.

Besides the patterns' matches (email, ip, card, phone), a term can give a
person away: a name that stands in nearly every signature with one address.
How much a term reveals of an entity is their pointwise mutual information
over the corpus, relative to the entity's own information; terms beyond a
disclosure threshold are spans of kind ``term`` wherever they stand, as they
give the entity away in any document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkback.llm.columns import let
from talkback.session import materialize, table_path

#: Kinds in the order in which spans at one place are listed.
KINDS = ["email", "ip", "card", "phone", "term"]
#: A term reveals an entity from this share of the entity's information on,
#: if they meet at least this many times.  Words that meet a rare entity once do
#: so by chance: as many would if entities were dealt anew over the lines.
DISCLOSURE, CONTEXTS = 0.9, 2

_DIGITS = "[^0-9]"
# A match starts where a run of its characters starts or the last match ended (\G);
# possessive runs keep long texts linear.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
_IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def _spans(text: Column, kind: str, pattern: str, valid) -> Column:
    """Spans (start, kind number, end, value) of the matches that are ``valid``."""
    step = lambda place, gap, match: F.struct(
        (place["at"] + F.length(gap) + F.length(match)).alias("at"),
        F.concat(place["found"], F.array(F.struct((place["at"] + F.length(gap)).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (place["at"] + F.length(gap) + F.length(match)).alias("end"), match.alias("value")))).alias("found"),
    )
    none = F.expr("cast(array() as array<struct<start: int, kind: int, end: int, value: string>>)")
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    pieces = F.filter(pieces, lambda p: p["match"].isNotNull())
    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("found")), lambda place, p: step(place, p["gap"], p["match"]), lambda place: place["found"])
    return F.filter(found, lambda s: valid(s["value"]))


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    places = F.sequence(F.lit(1), F.length(digits))
    doubled = lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
    return F.aggregate(F.transform(places, doubled), F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def pattern_spans(text: Column) -> Column:
    """All valid pattern matches of a text, by start and kind; a pattern runs only where its signs occur."""
    none = F.expr("cast(array() as array<struct<start: int, kind: int, end: int, value: string>>)")
    some = lambda condition, spans: F.when(condition, spans).otherwise(none)
    parts_fit = lambda ip: F.forall(F.split(ip, r"\."), lambda p: F.coalesce(p.try_cast("int"), F.lit(256)) <= 255)
    digits = lambda value: F.regexp_replace(value, _DIGITS, "")
    # Separators that do not stand alone between two digits end a card number.
    joined = F.regexp_replace(text, r"(?<![0-9])[\x20-]|[\x20-](?![0-9])", "_")
    card = lambda value: let(digits(value), lambda d: F.length(d).between(14, 19) & _luhn(d))
    return F.array_sort(
        F.concat(
            some(F.contains(text, F.lit("@")), _spans(text, "email", _EMAIL, lambda v: F.lit(True))),
            some(text.rlike(r"[0-9]\.[0-9]++\.[0-9]"), _spans(text, "ip", _IP, parts_fit)),
            some(text.rlike(r"[0-9](?:[\x20-]?[0-9]){13}"), let(joined, lambda t: _spans(t, "card", r"[0-9][0-9\x20-]+", card))),
            some(F.contains(text, F.lit("+")), _spans(text, "phone", _PHONE, lambda v: F.length(digits(v)).between(10, 15))),
        )
    )


def _entity_lines(found: DataFrame) -> DataFrame:
    """(doc, entity, line, at, spans) of each line with an entity; ``at`` is the line's start."""
    each = found.where(F.size("base") > 0).select("doc", "text", F.col("base").alias("spans"), F.explode("base").alias("span"))
    before = F.substring("text", F.lit(1), F.col("span.start"))
    at = F.col("span.start") - F.length(F.substring_index(before, "\n", -1))
    each = each.withColumn("at", at)
    line = F.substring_index(F.substring(F.col("text"), F.col("at") + 1, F.length("text")), "\n", 1)
    return each.select("doc", F.struct("span.kind", F.lower("span.value").alias("value")).alias("entity"), line.alias("line"), "at", "spans")


def _terms(lines: DataFrame) -> DataFrame:
    """``lines`` by word outside all spans, as lower-case term with its start and end in the text."""
    step = lambda place, w: F.struct((place["at"] + F.length(w) + 1).alias("at"), F.concat(place["found"], F.array(F.struct(place["at"].alias("start"), F.lower(w).alias("term")))).alias("found"))
    none = F.expr("cast(array() as array<struct<start: int, term: string>>)")
    pieces = F.aggregate(F.split("line", r"[\x20\x09-\x0D]"), F.struct(F.col("at"), none.alias("found")), step, lambda place: place["found"])
    words = lines.select("*", F.explode(pieces).alias("w")).where("w.term <> ''")
    words = words.select("*", F.col("w.term").alias("term"), F.col("w.start").alias("start"), (F.col("w.start") + F.length("w.term")).alias("end"))
    return words.where("NOT exists(spans, s -> s.start < end AND start < s.end)").drop("w", "spans")


def find_personal_data(docs: DataFrame, disclosure: float = DISCLOSURE, contexts: int = CONTEXTS) -> DataFrame:
    """``docs`` (doc_id, text) with base, the pattern spans, and terms, those of revealing terms.

    Spans are (start, kind, end, value) in code points, end exclusive, sorted;
    kind is an index of KINDS.  A null text is empty.  Rows with equal doc_id
    and text are one document.  Other columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = docs.withColumn("base", pattern_spans(F.col("text"))).withColumn("doc", F.struct(F.coalesce("doc_id", F.lit(-1)).alias("id"), F.xxhash64("text").alias("text")))
    terms = _terms(_entity_lines(found))
    met = terms.groupBy("entity", "term").agg(F.countDistinct("doc", "at").alias("both")).where(F.col("both") >= contexts)
    entities = terms.groupBy("entity").agg(F.countDistinct("doc", "at").alias("of_entity"))
    words = docs.select(F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("w")).groupBy(F.xxhash64("w").alias("word")).agg(F.count("*").alias("of_term"))
    total = docs.agg(F.sum(F.size(F.split("text", "\n")))).first()[0] or 1
    scored = met.withColumn("word", F.xxhash64("term")).join(words, "word").join(entities, "entity")
    information = F.log(F.col("both") * F.lit(float(total)) / (F.col("of_entity") * F.col("of_term")))
    revealing = materialize(scored.where(information >= disclosure * F.log(F.lit(float(total)) / F.col("of_entity"))).select("term").distinct())  # written first: a small table spares the texts' words a shuffle
    held = found.select("doc", F.explode(F.array_distinct(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"))).alias("term"))
    held = held.join(revealing, "term").groupBy("doc").agg(F.collect_set("term").alias("names"))
    none = F.expr("cast(array() as array<struct<start: int, kind: int, end: int, value: string>>)")
    return found.join(held, "doc", "left").select("doc_id", "text", "base", F.when(F.col("names").isNotNull(), _term_spans()).otherwise(none).alias("terms"))


def _term_spans() -> Column:
    """Spans of all words of ``text`` that are among ``names`` and outside the spans ``base``."""
    none = F.expr("cast(array() as array<struct<start: int, kind: int, end: int, value: string>>)")

    def step(place, word):
        start, end = place["at"], place["at"] + F.length(word)
        named = F.array_contains("names", F.lower(word)) & ~F.exists("base", lambda s: (s["start"] < end) & (start < s["end"]))
        span = F.struct(start.alias("start"), F.lit(KINDS.index("term")).alias("kind"), end.alias("end"), F.lower(word).alias("value"))
        return F.struct((end + 1).alias("at"), F.when(named, F.concat(place["found"], F.array(span))).otherwise(place["found"]).alias("found"))

    return F.aggregate(F.split("text", r"[\x20\x09-\x0D]"), F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda place: place["found"])


def sanitised(found: DataFrame) -> DataFrame:
    """Result of :func:`find_personal_data` with clean_text: addresses and numbers generalised to their kind, terms removed."""
    spans = F.array_sort(F.concat("base", "terms"))
    name = lambda s: F.when(s["kind"] == KINDS.index("term"), "").otherwise(F.concat(F.lit("<"), F.get(F.array(*map(F.lit, KINDS)), s["kind"]), F.lit(">")))
    step = lambda done, s: F.when(s["start"] < done["at"], done).otherwise(F.struct(s["end"].alias("at"), F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"]), name(s)).alias("text")))
    clean = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step, lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    return found.withColumn("clean_text", clean)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(spark.read.parquet(table_path(folder, "documents")))
    label = lambda s: F.concat_ws(":", F.get(F.array(*map(F.lit, KINDS)), s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
    listed = lambda spans: F.array_join(F.transform(spans, label), ",")
    of_kind = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    counts = [of_kind(k).alias(f"n_{KINDS[k]}") for k in range(4)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.array_sort(F.concat("base", "terms"))).alias("spans"))
