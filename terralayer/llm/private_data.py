"""Find personal data, and the words that give it away, with DataFrame functions alone.

E-mail addresses, IP addresses, card and phone numbers are matched by pattern and checked. Removing them is
not enough when a name or phrase in the text identifies the same person. So every such value is treated as a
protected entity, and the corpus tells how strongly each word in the same text points back to it: their pointwise
mutual information over documents, as a share of the entity's own information content. Words at or above a
threshold are spans too, and are generalised or removed with the rest.

Copies of one text say nothing new, so a word counts only when it meets the entity in several different
texts, and in different ones at least half of the time. Texts are told apart by the two least hashes of their
words, which a copy with small edits mostly keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terralayer.llm.tables import durable, packed, stored, unpacked
from terralayer.sources.tables import load

#: Share of an entity's information that a word may give away.
DISCLOSURE = 0.9
#: Different texts in which the word must meet the entity.
LEAST_TEXTS = 3
#: Tables of up to this many words, each a hash or two, are broadcast; larger ones are joined by shuffling.
BROADCAST_TERMS = 500_000

# A local part starts where its run of characters does, or where the match before it ended.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*_PATTERNS, "term")
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_TERM = r"\p{L}{3,}"
_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled and summed by digits, completes tens."""
    places = F.split(F.reverse(digits), "")
    added = F.transform(
        F.filter(places, lambda d: d != ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + (d.cast("int") >= 5).cast("int")),
    )
    return F.aggregate(added, F.lit(0), lambda total, d: total + d) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    length = F.length(_digits(value))
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return length.between(13, 19) & _passes_luhn(_digits(value))
    if kind == "phone":
        return length.between(9, 15)
    return F.lit(True)


def matches(text: Column, pattern: Column, kind: str) -> Column:
    """(kind, start, end, value) of every match, leftmost first; places count code points from 0."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    # What stands between the matches places them.
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))

    def step(so_far: Column, piece: Column) -> Column:
        begin = so_far["at"] + F.length(piece["gap"])
        end = begin + F.length(piece["value"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.when(piece["value"].isNull(), so_far).otherwise(
            F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).cast(_SPANS).alias("spans"))
        )

    spans = F.aggregate(pieces, start, step, lambda total: total["spans"])
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(_SPANS))


def pattern_spans(text: str) -> Column:
    """Every checked match of the four kinds, by kind, then place. A failing match is dropped."""
    return F.concat(*[
        F.filter(matches(F.col(text), F.lit(pattern), kind), lambda s: _holds(kind, s["value"]))
        for kind, pattern in _PATTERNS.items()
    ])


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_TERM), F.lit(0)))


def _term_keys(text: Column) -> Column:
    return F.transform(_terms(text), lambda term: F.xxhash64(term))


def _few(terms: DataFrame) -> bool:
    return terms.count() <= BROADCAST_TERMS


def _documents_with(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, with_term): in how many documents each of these terms is, if in any."""
    words = documents.select(F.explode(_term_keys(F.col("text"))).alias("term"))
    if _few(terms):
        words = words.join(F.broadcast(terms), "term")
        return words.groupBy("term").agg(F.count("*").alias("with_term"))
    return words.groupBy("term").agg(F.count("*").alias("with_term")).join(terms, "term")


def telling_terms(documents: DataFrame, found: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """(entity, term) pairs whose term gives away at least `disclosure` of the entity; terms are hashes. `found`
    holds, by `row`, the `entities` of each document that has any, and its `terms`.

    Only words that stand beside a repeated entity in several documents are counted over the corpus."""
    texts = found.dropDuplicates(["row"]).withColumn("at", F.slice(F.array_sort("terms"), 1, 2))
    inside = texts.select("row", "at", F.explode(F.array_distinct("entities")).alias("entity"))
    entities = durable(
        inside.groupBy("entity").agg(F.count("*").alias("with_entity"), F.count_distinct("at").alias("n_texts"))
        .where(F.col("n_texts") >= LEAST_TEXTS).drop("n_texts")
    )
    inside = durable(inside.join(entities, "entity"))
    words = texts.join(inside.select("row").distinct(), "row", "left_semi").select("row", "at", F.explode("terms").alias("term"))
    beside = durable(words.groupBy("term").count().where(F.col("count") >= LEAST_TEXTS).select("term"))

    both, entity, term, n = (F.col(c).cast("double") for c in ("with_both", "with_entity", "with_term", "n_documents"))
    # A word in more documents than this cannot tell enough, even if it is in all that hold the entity.
    rare = F.log(n / term) >= disclosure * F.log(n / entity) - 1e-9
    most = entities.agg(F.max("with_entity").alias("with_entity")).crossJoin(documents.agg(F.count("*").alias("n_documents")))
    terms = durable(
        _documents_with(documents, beside).crossJoin(F.broadcast(most)).where(rare).select("term", "with_term", "n_documents")
    )
    met = F.broadcast(terms) if _few(terms) else terms
    shared = F.log(both * n / (entity * term)) / F.log(n / entity)
    return (
        words.join(met, "term").join(inside.drop("at"), "row").where(rare)
        .groupBy("entity", "term", "with_entity", "with_term", "n_documents")
        .agg(F.count("*").alias("with_both"), F.count_distinct("at").alias("n"))
        .where((F.col("n") >= LEAST_TEXTS) & (2 * F.col("n") >= F.col("with_both")))
        .where((F.col("n_documents") > F.col("with_entity")) & (shared >= disclosure))
        .select("entity", "term")
    )


def personal_spans(documents: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """(doc_id, row, spans) of every document: pattern spans, then `term` spans of the words that give away
    an entity in the same document. `row` fingerprints the text, for rows that share an id.

    Null and empty texts have no spans."""
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    entities = F.transform("base", lambda s: F.xxhash64(F.lower(s["value"])))
    found = stored(
        rows.withColumn("base", pattern_spans("text")).withColumn("entities", entities)
        .select("doc_id", "row", "base", "entities", F.when(F.size("entities") > 0, _term_keys(F.col("text"))).alias("terms")),
        "personal-data",
    )
    holders = found.where(F.size("entities") > 0).select("row", "entities", "terms")
    telling = telling_terms(rows, holders, disclosure)
    words = durable(
        holders.select("row", F.explode("entities").alias("entity")).distinct()
        .join(telling, "entity").select("row", "term").distinct()
    )
    keys = words.groupBy("row").agg(F.collect_set("term").alias("keys"))
    told = rows.join(F.broadcast(keys) if _few(words) else keys, "row")
    terms = F.array_sort(F.filter(_terms(F.col("text")), lambda term: F.array_contains("keys", F.xxhash64(term))))
    # Letters only, so the words need no quoting.
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(terms, "|"), F.lit(r")(?!\p{L})"))
    told = (
        told.select("row", "text", pattern.alias("pattern"))
        .select("row", matches(F.col("text"), F.col("pattern"), "term").alias("more"))
        .dropDuplicates(["row"])
    )
    none = F.array().cast(_SPANS)
    return found.join(told, "row", "left").select("doc_id", "row", F.concat("base", F.coalesce("more", none)).alias("spans"))


def sanitise(documents: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """`documents` with every personal span replaced by its kind in brackets, such as [EMAIL], and telling
    words removed. Of overlapping spans the first, then the longest, is replaced."""
    spans = personal_spans(documents, disclosure).dropDuplicates(["row"]).select(F.col("row").alias("_row"), "spans")
    by_place = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("minus_end"), s["kind"].alias("kind"))))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(so_far: Column, span: Column) -> Column:
        kept = F.substring(F.col("text"), so_far["at"] + 1, span["start"] - so_far["at"])
        sign = F.when(span["kind"] == "term", F.lit("")).otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        return F.when(span["start"] < so_far["at"], so_far).otherwise(
            F.struct((-span["minus_end"]).alias("at"), F.concat(so_far["done"], kept, sign).alias("done")))

    clean = F.aggregate(by_place, begin, step, lambda end: F.concat(end["done"], F.substring(F.col("text"), end["at"] + 1, F.length("text"))))
    joined = packed(documents).join(spans, F.xxhash64("doc_id", F.coalesce("text", F.lit(""))) == F.col("_row"), "left")
    return unpacked(joined.withColumn("text", F.when(F.size("spans") > 0, clean).otherwise(F.col("text"))), documents.columns)


def written(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def document_private_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: personal data by kind, a digest of the pattern spans, and all spans."""
    found = personal_spans(load(spark, base_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in _PATTERNS],
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        count("term").alias("n_term"),
    )
