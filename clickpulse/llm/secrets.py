"""Find credentials in texts and tell live ones from examples by who owns them.

A credential that was copied out of a tutorial shows up under many owners or in a
great many repositories; one that belongs to somebody stays in few places.  Candidates are found by
pattern in every text, their hashes are counted corpus-wide by distinct owner
and distinct repository, and the counts travel back to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.text import marked_rows
from clickpulse.session import materialize

#: Patterns by kind, in the order that breaks ties between spans that start together.
#: ``value`` picks the part that identifies the credential, ``least`` its shortest length.
PATTERNS = {
    "assign": {"pattern": r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "value": 1, "least": 6},
    "access": {"pattern": r"AKIA[A-Z0-9]{16,}", "value": 0, "least": 20},
    "hex": {"pattern": r"[0-9a-f]{24,}", "value": 0, "least": 24},
}
#: Mixed-case strings with digits that stand on their own.  They count as secrets only if few owners have them.
LOOSE = {"bare": {"pattern": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z_-]*+[0-9])(?=[a-z0-9_-]*+[A-Z])(?=[A-Z0-9_-]*+[a-z])[A-Za-z0-9_-]{20,}", "value": 0, "least": 20}}

#: A value that more owners share, or that stands in more repositories, is an example, not a live credential.
MAX_OWNERS, MAX_REPOSITORIES = 2, 100


def pattern_spans(text: Column, hits: Column, kind: str, place: int, pattern: str, value: int, least: int) -> Column:
    """Positions in code points, and a hash of the value, of the matches in ``hits``.

    The text between matches, which ``split`` returns, gives their positions.
    """
    pieces = F.arrays_zip(hits.alias("hit"), F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits)).alias("gap"))
    none = "array<struct<start:int,place:int,end:int,kind:string,value:bigint>>"

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["hit"])
        found = F.regexp_extract(piece["hit"], pattern, value) if value else piece["hit"]
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(kind).alias("kind"), F.xxhash64(found).alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(found) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    walk = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), F.array().cast(none).alias("spans")), step, lambda state: state["spans"])
    return F.when(F.size(hits) > 0, walk).otherwise(F.array().cast(none))


def candidate_spans(texts: DataFrame, text: str) -> DataFrame:
    """Add ``sure`` and ``loose``, the spans of the two groups of patterns.

    Matches are a column of their own first, so each pattern runs once over texts without any.
    """
    rules = PATTERNS | LOOSE
    matched = texts.withColumns({f"_{kind}": F.regexp_extract_all(text, F.lit(rule["pattern"]), F.lit(0)) for kind, rule in rules.items()})
    found = {kind: pattern_spans(F.col(text), F.col(f"_{kind}"), kind, place, **rule) for place, (kind, rule) in enumerate(rules.items())}
    return (matched.withColumns({"sure": F.concat(*[found[k] for k in PATTERNS]), "loose": F.concat(*[found[k] for k in LOOSE])})
            .drop(*[f"_{kind}" for kind in rules]))


def find_secrets(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source",
                 repository: str = "doc_id", max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """``doc_id, text_hash, secrets`` for every row of ``documents``.

    ``secrets`` lists ``start, place, end, kind, owners, repositories, live`` in text
    order.  A null text has none.  A null owner or repository counts as one owner or
    repository of its own.  Repeated rows each get their own result.
    """
    texts = (documents.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_hash"),
                              F.coalesce(F.xxhash64(F.col(owner).cast("string")), F.lit(0)).alias("owner"),
                              F.coalesce(F.xxhash64(F.col(repository).cast("string")), F.lit(0)).alias("repository"),
                              F.coalesce(F.col(text), F.lit("")).alias("text")))
    scanned = (candidate_spans(texts, "text")
               .withColumn("spans", F.concat("sure", F.filter("loose", lambda x: ~F.exists(
                   "sure", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"])))))
               .drop("sure", "loose", "text"))
    scanned = materialize(scanned).withColumn("row", F.monotonically_increasing_id())
    spans = scanned.select("row", "owner", "repository", F.explode("spans").alias("span")).withColumn("value", F.col("span.value"))

    use = spans.groupBy("value").agg(F.countDistinct("owner").alias("owners"), F.countDistinct("repository").alias("repositories"))
    live = (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
    judged = (spans.select("row", "value", "span").join(use, "value")
              .where(live | (F.col("span.place") < len(PATTERNS)))
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                  "span.start", "span.place", "span.end", "span.kind", "owners", "repositories", live.alias("live")))).alias("secrets")))
    nothing = F.array().cast(judged.schema["secrets"].dataType)
    return (scanned.select("row", "doc_id", "text_hash").join(judged, "row", "left")
            .select("doc_id", "text_hash", F.coalesce("secrets", nothing).alias("secrets")))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with each of the given spans replaced; spans that overlap count as one."""
    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], F.array(gap, F.lit(mask)))).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    return F.aggregate(spans, start, step, lambda s: F.concat(F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.length(text))))


def mask_live_secrets(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` with every live credential in ``text`` replaced by a mask."""
    live = (find_secrets(documents).select("doc_id", "text_hash", F.filter("secrets", lambda s: s["live"]).alias("mark"))
            .where(F.size("mark") > 0).dropDuplicates(["doc_id", "text_hash"]))
    text = F.when(F.col("_mark").isNull(), F.col("text")).otherwise(masked(F.col("text"), F.col("_mark")))
    return marked_rows(documents, live).withColumn("text", text).drop("_mark")
