"""Personal data in texts, and the terms that give it away, with DataFrame functions alone.

Emails, network addresses, card and phone numbers are found by pattern. A term that stands near one of them discloses
it if most texts that hold the term hold that very value: p(value | term) is the term's pointwise mutual information
with the value as a share of the value's own information, on a linear scale. Counts come from the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

KINDS = ("email", "ip", "card", "phone")
#: One pattern a kind. The looks behind and the possessive repeats only spare the engine retries within one run of
#: characters that can't match; ``\\G`` is where the match before ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){11}", "phone": r"\+[0-9]"}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"
_WORD = r"\p{L}{3,}+"
REACH = 48


def _lower(text: Column) -> Column:
    """Lower case with every character in its place; the dotted capital I alone would become two."""
    return F.lower(F.replace(text, F.lit("\u0130"), F.lit("i")))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))

    def add(total: Column, k: Column) -> Column:
        digit = digits.substr(k, F.lit(1)).cast("int")
        return total + F.when((k % 2 == 1) | (digit == 9), digit).otherwise(digit * 2 % 9)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    size = F.length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": F.when(size.between(12, 19), _luhn(value)).otherwise(False),
        "phone": size.between(9, 15),
    }[kind]


def _matches(text: Column, pattern: Column, number: int) -> Column:
    """Every match of ``pattern`` as a span of the kind ``number``."""
    pairs = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)), F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap)))
    none = F.array().cast(_SPAN)

    def step(state: Column, pair: Column) -> Column:
        first = state["at"] + pair["1"]
        last = first + F.coalesce(F.length(pair["0"]), F.lit(0))
        span = F.array(F.struct(first.alias("start"), F.lit(number).alias("kind"), last.alias("end"), pair["0"].alias("value"))).cast(_SPAN)
        return F.struct(last.alias("at"), F.when(pair["0"].isNull(), state["out"]).otherwise(F.concat(state["out"], span)).alias("out"))

    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("out")), step, lambda state: state["out"])


def _spans_of_kind(text: Column, number: int) -> Column:
    kind = KINDS[number]
    valid = F.filter(_matches(text, F.lit(PATTERNS[kind]), number), lambda s: _valid(kind, s["value"]))
    return F.when(text.rlike(_HINTS[kind]), valid).otherwise(F.array().cast(_SPAN))


def spans_of(text: Column) -> Column:
    """The spans of ``text`` by start, then kind: code points, end exclusive, the kind as its place in ``KINDS``."""
    return F.array_sort(F.concat(*[_spans_of_kind(text, number) for number in range(len(KINDS))]))


def disclosing_terms(spans: DataFrame, docs: DataFrame, support: int, threshold: float) -> DataFrame:
    """(value, term): terms near ``value`` in ``support`` different texts or more, in at least ``threshold`` of all texts with the term."""
    near = spans.select(F.col("s.value").alias("value"), F.explode("terms").alias("term"), "text_hash").distinct()
    joint = near.groupBy("value", "term").agg(F.count("*").alias("both")).where(F.col("both") >= support)
    words = docs.select("text").distinct().select(F.explode(F.array_distinct(F.regexp_extract_all(_lower(F.col("text")), F.lit(_WORD), F.lit(0)))).alias("term"))
    return joint.join(words.groupBy("term").agg(F.count("*").alias("alone")), "term").where(F.col("both") >= threshold * F.col("alone")).select("value", "term")


def sanitise(docs: DataFrame, support: int = 3, threshold: float = 0.5) -> DataFrame:
    """``docs`` with columns ``base``, ``spans`` and ``clean_text`` in place of any of those names.

    ``base`` are the spans found by pattern, ``spans`` those and all places of the terms that disclose one of their
    values (kind 4), which are learned from what stands within ``REACH`` characters of it. In ``clean_text`` personal
    data is replaced by its kind in brackets and a term by ``[term]``; of spans that overlap, the first names them all.
    A null text counts as empty, and stays null in ``clean_text``.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.drop("base", "spans", "clean_text", "text_hash", "told").withColumn("base", spans_of(text))
    private = found.where(F.size("base") > 0).select("text", F.xxhash64("text").alias("text_hash"), F.explode("base").alias("s"))

    first = F.greatest(F.col("s.start") - REACH, F.lit(0))
    around = _lower(F.col("text").substr(first + 1, F.col("s.end") + REACH - first))
    outside = F.regexp_replace(around, r"\S*[^\p{L}\s.,;:!?]\S*", " ")
    near = private.select("s", "text_hash", F.array_distinct(F.regexp_extract_all(outside, F.lit(_WORD), F.lit(0))).alias("terms"))
    telling = disclosing_terms(near, docs, support, threshold)
    told = private.select("text_hash", F.col("s.value").alias("value")).distinct().join(telling, "value").groupBy("text_hash").agg(F.collect_set("term").alias("told"))
    # Only texts with personal data take part in the join; the others, mostly far more, stay where they are.
    holding = found.where(F.size("base") > 0).withColumn("text_hash", F.xxhash64("text")).join(told, "text_hash", "left").drop("text_hash")
    others = found.where(F.size("base") == 0).withColumn("base", F.array().cast(_SPAN)).withColumn("told", F.lit(None).cast("array<string>"))
    joined = holding.unionByName(others)

    terms = _matches(_lower(text), F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join("told", "|"), F.lit(r")(?!\p{L})")), len(KINDS))
    spans = F.when(F.col("told").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", terms)))
    names = F.array(*[F.lit(f"[{kind}]") for kind in (*KINDS, "term")])

    def replace(state: Column, s: Column) -> Column:
        fresh = F.when(s["start"] >= state["at"], F.concat(text.substr(state["at"] + 1, s["start"] - state["at"]), F.element_at(names, s["kind"] + 1))).otherwise("")
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], fresh).alias("out"))

    clean = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), replace, lambda state: F.concat(state["out"], text.substr(state["at"] + 1, F.length(text))))
    return joined.withColumn("spans", spans).withColumn("clean_text", F.when(F.size("spans") > 0, clean).otherwise(F.col("text"))).drop("told")


def private_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts of personal data by kind, a digest of where it stands, and all spans that have to go."""
    found = sanitise(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    kinds = F.array(*[F.lit(kind) for kind in (*KINDS, "term")])
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("bigint")
    counts = [count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
