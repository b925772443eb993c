"""Find personal data by fixed formats, and further identifiers by the words before them.

E-mail and IP addresses, card and phone numbers have formats of their own. Where such a value stands, the two words
before it become a pattern of its kind. Patterns and the values they introduce form a graph that is scored in
turns: a pattern is as good as the known values it introduces, and a value found by patterns is as good as the best of them. Found
values then count as known for further patterns, until no pattern is good enough. Accepted patterns are not judged again, so none lives on
its own finds. All steps are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinspark.llm.scratch import documents, same, saved

# Where a search from the start of a run of characters fails, it fails from within the run too; the
# lookbehinds say so, and possessive quantifiers never look back.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Words with a digit or an @, which may be identifiers. Neighbouring groups of digits are one identifier.
_DIGITS = r"\(?[0-9]++(?:[().-]++[0-9]++)*+\)?+"
_TOKEN = (rf"(?<![^\x20\x09-\x0D])(?:[^\x20\x09-\x0D0-9A-Za-z@(]*+{_DIGITS}(?:\x20{_DIGITS}(?=[^\x20\x09-\x0D0-9A-Za-z@]*+(?:[\x20\x09-\x0D]|\z)))++[^\x20\x09-\x0D]*+"
          r"|[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+)")
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
LEAST_SCORE, LEAST_VALUES = 0.8, 5


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (F.when(kind == "ip", value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
            .when(kind == "card", F.length(digits).between(13, 19) & F.call_function("luhn_check", digits))
            .when(kind == "phone", F.length(digits).between(9, 15)).otherwise(True))


def matches(rows: DataFrame) -> DataFrame:
    """All matches of the formats and all possible identifiers: (doc_id, text_key, kind, value, before, start, end).

    ``before`` holds the two words before an identifier, spelt backwards, if nothing else was found between. Places count characters from 0.
    """
    text, digit = F.col("text"), F.col("text").rlike("[0-9]")
    needs = {"email": F.contains(text, F.lit("@")), "ip": digit, "card": digit, "phone": F.contains(text, F.lit("+")), "token": digit | F.contains(text, F.lit("@"))}
    # The parts between matches give the places.
    # Backwards, the last words of a gap are found at once, however long they are.
    words = lambda gap: F.lower(F.regexp_extract(F.reverse(gap), r"\A[\x20\x09-\x0D]++([^\x20\x09-\x0D]++[\x20\x09-\x0D]++[^\x20\x09-\x0D]++)", 1))
    pair = lambda kind: lambda gap, value: F.struct(F.length(gap).alias("gap"), (words(gap) if kind == "token" else F.lit("")).alias("before"), value.alias("value"))
    found = [F.struct(F.lit(kind).alias("kind"), F.when(needs[kind], F.zip_with(
        F.split(text, p, -1), F.regexp_extract_all(text, F.lit(p), F.lit(0)), pair(kind))).alias("all")) for kind, p in {**PATTERNS, "token": _TOKEN}.items()]
    each = rows.select("doc_id", "text_key", F.explode(F.array(*found)).alias("f")).select("doc_id", "text_key", "f.kind", F.posexplode("f.all").alias("i", "m"))
    each = each.select("doc_id", "text_key", "kind", "i", "m.*").where("value is not null").distinct()
    end = F.sum(F.col("gap") + F.length("value")).over(Window.partitionBy("doc_id", "text_key", "kind").orderBy("i"))
    return each.withColumn("end", end).select("doc_id", "text_key", "kind", "value", "before", (F.col("end") - F.length("value")).alias("start"), "end")


def _learnt(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """(pattern, kind) of patterns good enough. ``edges``: distinct (pattern, value); ``seeds``: distinct (value, kind)."""
    sizes = saved(edges.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_VALUES), "pattern-sizes")
    values, good = seeds.withColumn("score", F.lit(1.0)), None
    while True:
        support = edges.join(values, "value").groupBy("pattern", "kind").agg(F.sum("score").alias("sum"), F.count_if(F.col("score") >= LEAST_SCORE).alias("known"))
        quality = F.col("sum") / (F.col("n") + 1)
        fresh = support.where(F.col("known") >= LEAST_VALUES).join(sizes, "pattern").where(quality >= LEAST_SCORE).groupBy("pattern").agg(
            F.max_by("kind", F.struct(quality, "kind")).alias("kind"), F.max(quality).alias("quality"))
        fresh = saved(fresh if good is None else fresh.join(good, "pattern", "left_anti"), "patterns")
        good = fresh if good is None else good.union(fresh)
        if fresh.isEmpty():
            return good.select("pattern", "kind")
        more = edges.join(fresh, "pattern").select("value", "kind", F.col("quality").alias("score"))
        values = saved(values.union(more).groupBy("value", "kind").agg(F.max("score").alias("score")), "values")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per span: (doc_id, text_key, kind, start, end, base), in characters, end exclusive.

    Kinds are email, ip, card and phone. ``base`` tells spans in a fixed format from identifiers that only a pattern
    found. Texts and words may have any length. Null and empty texts have no spans; repeated rows, equal in id and text, give their spans
    once; an empty table gives none.
    """
    found = saved(matches(documents(docs, id_col, text_col)), "matches")
    base = found.where((F.col("kind") != "token") & _valid(F.col("kind"), F.col("value"))).select("doc_id", "text_key", "kind", "start", "end", F.lit(True).alias("base"))
    trimmed = F.regexp_replace("value", r"[^0-9A-Za-z]++$", "")
    tokens = found.where("kind = 'token'").select("doc_id", "text_key", "start", (F.col("start") + F.length(trimmed)).alias("end"), trimmed.alias("value"), F.col("before").alias("pattern"))
    tokens = tokens.where("pattern <> '' and (value like '%@%' or length(regexp_replace(value, '[^0-9]', '')) >= 4)")
    b = base.select("doc_id", "text_key", "kind", F.col("start").alias("a"), F.col("end").alias("b"))
    known = tokens.join(b, same(tokens, b, "doc_id", "text_key") & (F.col("a") < F.col("end")) & (F.col("b") > F.col("start")), "left")
    tokens = saved(known.groupBy(tokens["doc_id"], tokens["text_key"], "start", "end", "value", "pattern").agg(F.min("kind").alias("known")), "tokens")
    value = F.lower("value").alias("value")
    good = _learnt(saved(tokens.select("pattern", value).distinct(), "pattern-values"), tokens.where("known is not null").select(value, F.col("known").alias("kind")).distinct())
    more = tokens.where("known is null").join(good, "pattern").select("doc_id", "text_key", "kind", "start", "end", F.lit(False).alias("base"))
    return base.union(more)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: spans in fixed formats by kind, a digest of these, and all spans as kind:start:end."""
    order = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    spans = find_personal_data(docs, id_col, text_col).withColumn("span", F.struct(order.alias("o"), "start", F.concat_ws(":", "kind", "start", "end").alias("s")))
    joined = lambda c: F.array_join(F.transform(F.sort_array(c), lambda x: x["s"]), ",")
    by_doc = spans.groupBy("doc_id", "text_key").agg(
        *[F.count_if(F.col("base") & (F.col("kind") == k)).alias(f"n_{k}") for k in PATTERNS],
        joined(F.collect_list(F.when(F.col("base"), F.col("span")))).alias("base_spans"), joined(F.collect_list("span")).alias("spans"))
    rows = documents(docs, id_col, text_col).select("doc_id", "text_key")
    return rows.join(by_doc, same(rows, by_doc, "doc_id", "text_key"), "left").select(
        rows["doc_id"], *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in PATTERNS],
        F.sha2(F.coalesce("base_spans", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))


def personal_data_query(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data(spark.read.parquet(f"{root}/documents.parquet"))
