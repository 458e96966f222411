"""Secrets in texts, and how many owners share each of them.

Patterns find candidates. Candidates are hashed and counted over the corpus by distinct repository and owner: a value
that many owners or many repositories have is a copied example, one that stays with its owner looks live. The counts also
decide on random-looking strings that no pattern names: they are secrets only where they look live. Paths and names made of words do not
look random. Everything here is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm.components import ids_are_unique, numbered, write_once
from tessera.llm.words import read_documents

#: Kind, pattern and the group that holds the value. The order breaks ties between spans with the same start.
PATTERNS: list[tuple[str, str, int]] = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2),
    ("access", r"AKIA[A-Z0-9]{16,}", 0),
    ("hex", r"[0-9a-f]{24,}", 0),
    ("random", r"[A-Za-z0-9+/_=-]{20,}", 0),
]
BASE_KINDS = 3
ASSIGN_LEAST = 6
#: A value with more owners than this, or in more repositories, is an example that people copy.
OWNERS_MOST, REPOSITORIES_MOST = 2, 20
#: A part of a path or name, and the words and numbers in it. Random letters and digits change their kind every two or three
#: characters, words much later: a part looks random with so many pieces of so few characters on average.
PART, PIECE = r"[A-Za-z0-9]+", r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+"
PIECES_LEAST, PIECE_CHARS_MOST = 5, 3
#: Any text with a candidate matches this.
HINT = r"[:=]|[A-Za-z0-9+/_=-]{20}"


def pattern_spans(text: Column, pattern: str, group: int) -> Column:
    """Leftmost matches that do not overlap: an array of ``start``, ``end`` (in code points) and ``value``.

    Spark gives the matches and the text between them; a running sum of their lengths gives the positions.
    """
    found = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
                         F.transform(F.split(text, pattern, -1), F.length).alias("gap"))
    empty = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)").alias("spans"))

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.length(x["whole"])
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return F.aggregate(F.filter(found, lambda x: x["whole"].isNotNull()), empty, add, lambda state: state["spans"])


def looks_random(value: Column) -> Column:
    """Whether some part between separators changes between lower case, upper case and digits as often as random characters do."""
    def varied(part: Column) -> Column:
        pieces = F.regexp_count(part, F.lit(PIECE))
        return (pieces >= PIECES_LEAST) & (pieces * PIECE_CHARS_MOST >= F.length(part))

    mixed = value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")
    return mixed & F.exists(F.regexp_extract_all(value, F.lit(PART), F.lit(0)), varied)


def candidates(docs: DataFrame, id_col: str, text_col: str, repository: Column, owner: Column) -> DataFrame:
    """One row per candidate: ``id``, ``repository``, ``owner``, ``kind`` (its number), ``start``, ``end`` and ``hash``."""
    text = F.col("text")

    def spans_of(kind: int) -> Column:
        _, pattern, group = PATTERNS[kind]
        found = F.when(text.rlike(pattern), pattern_spans(text, pattern, group))
        return F.transform(found, lambda s: F.struct(F.lit(kind).alias("kind"), s.alias("at")))

    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), repository.alias("repository"), owner.alias("owner"))
            .where(text.rlike(HINT))
            .select("id", "repository", "owner", F.explode(F.concat(*(F.coalesce(spans_of(k), F.array()) for k in range(len(PATTERNS))))).alias("s"))
            .select("id", "repository", "owner", "s.kind", "s.at.start", "s.at.end", "s.at.value"))
    value = F.col("value")
    keep = F.when(F.col("kind") == 0, F.length(value) >= ASSIGN_LEAST).when(F.col("kind") == BASE_KINDS, looks_random(value)).otherwise(True)
    return rows.where(keep).select("id", "repository", "owner", "kind", "start", "end", F.sha2(value.cast("binary"), 256).alias("hash")).distinct()


def ownership(found: DataFrame) -> DataFrame:
    """Distinct repositories and owners of every candidate hash. Each step counts partly before it shuffles."""
    return (found.groupBy("hash", "owner", "repository").agg(F.lit(1).alias("one"))
            .groupBy("hash", "owner").agg(F.count("one").alias("repositories"))
            .groupBy("hash").agg(F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners")))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id",
         owner_col: str = "source") -> DataFrame:
    """Secrets of every document that has some: ``id_col`` and ``spans``, sorted by start and kind.

    A span has ``start``, ``kind`` (position in ``PATTERNS``), ``end``, ``owners``, ``repositories`` and ``live``. Spans of the
    named patterns always stay; random-looking strings count only if they are live and lie in no other span. A null text
    has no secrets, and a null owner or repository counts as one of its own. Ids must tell rows apart: see ``numbered``.
    """
    found = write_once(candidates(docs, id_col, text_col, F.col(repository_col), F.col(owner_col)), "secrets")
    live = (F.col("owners") <= OWNERS_MOST) & (F.col("repositories") <= REPOSITORIES_MOST)
    span = F.struct("start", "kind", "end", "owners", "repositories", live.alias("live"))
    spans = found.join(ownership(found), "hash").where((F.col("kind") < BASE_KINDS) | live).groupBy("id").agg(
        F.sort_array(F.collect_set(span)).alias("spans"))
    inside = lambda s: F.exists("spans", lambda b: (b["kind"] < BASE_KINDS) & (b["start"] < s["end"]) & (s["start"] < b["end"]))
    kept = F.filter("spans", lambda s: (s["kind"] < BASE_KINDS) | ~inside(s))
    return spans.select(F.col("id").alias(id_col), kept.alias("spans")).where(F.size("spans") > 0)


def redact(text: Column, spans: Column) -> Column:
    """Replace every span, longest cover first: live secrets by ``[secret]``, copied examples by ``[example]``."""
    def cut(state: Column, s: Column) -> Column:
        between = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        mark = F.when(s["live"], "[secret]").otherwise("[example]")
        joined = F.struct(F.greatest(s["end"], state["at"]).alias("at"), state["text"].alias("text"))
        return F.when(s["start"] < state["at"], joined).otherwise(
            F.struct(s["end"].alias("at"), F.concat(state["text"], between, mark).alias("text")))

    return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut,
                       lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text))))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(name) for name, _, _ in PATTERNS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and how many of them look live.

    Rows that share an id, or have none, are documents of their own.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    docs = docs.withColumn("row", F.col("doc_id")) if ids_are_unique(docs, "doc_id") else numbered(docs, "row")
    spans = F.coalesce("spans", F.array())
    rows = docs.select("doc_id", "row").join(scan(docs, "row", repository_col="row"), "row", "left")
    count = lambda test: F.size(F.filter(spans, test)).cast("bigint")
    of_kind = lambda kind: count(lambda s: s["kind"] == kind).alias(f"n_{PATTERNS[kind][0]}")
    return rows.select(
        "doc_id", *map(of_kind, range(BASE_KINDS)),
        F.sha2(listed(F.filter(spans, lambda s: s["kind"] < BASE_KINDS)).cast("binary"), 256).alias("base_sha256"),
        listed(spans).alias("spans"), count(lambda s: s["live"]).alias("n_live"))
