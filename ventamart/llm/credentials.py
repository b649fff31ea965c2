"""Secrets in texts: clear ones by pattern, weak ones by linking the parts of a credential.

A secret that names itself (``password = ...``), an access key id and a long
hexadecimal run are reported wherever they stand. A long random-looking token, a login
name or a server address alone prove nothing; they are reported only where they occur
together: an interval join pairs identifiers, secrets and endpoints of the same text
whose positions lie within one scope.

Everything is DataFrame functions; positions are in code points, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read_table

#: Parts of one credential lie within this many code points of each other.
SCOPE = 200

_ASSIGN = (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
           r"""([A-Za-z0-9+/_.=-]+)""")
_ACCESS = r"AKIA[A-Z0-9]{16,}"
_HEX = r"[0-9a-f]{24,}"
#: Weak parts: a login or account id, a random-looking token with both letters and
#: digits, a server address. Names may follow an underscore, as in ``DB_USER``.
_LOGIN = (r"""(?i)(?<![\p{L}\p{N}])(?:(?:client|account|access|user|key)_?(?:id|name)|login|username|user)["']?"""
          r"""\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""")
_TOKEN = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])"
          r"[A-Za-z0-9+/_-]{32,}+={0,2}+(?![A-Za-z0-9+/_=-])")
_SERVER = (r"(?i)(?<![\p{L}\p{N}])(?:[a-z][a-z0-9+]{1,15}://[a-z0-9.-]{3,}"
           r"|(?:host|endpoint|server)\x20*[:=]\x20*[a-z0-9.-]{4,})")

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "login", "token", "server")
CLEAR_KINDS = KINDS[:3]
_SPANS = "array<struct<start:bigint,kind_no:int,end:bigint>>"


def _has(text: Column, pattern: str) -> Column:
    """Whether ``pattern`` occurs; a plain search for a sign it needs spares most texts the regex."""
    needed = {_ASSIGN: ("=", ":"), _LOGIN: ("=", ":"), _SERVER: ("=", ":"), _ACCESS: ("AKIA",)}
    signs = [text.contains(sign) for sign in needed.get(pattern, ())]
    return reduce(Column.__or__, signs) & text.rlike(pattern) if signs else text.rlike(pattern)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even where a function of every element reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array, all values up to it combined.

    Every step doubles how many values each place covers, so n values take n log n work; adding
    one value at a time to a growing array would take n squared.
    """
    steps = lambda count: F.filter(F.sequence(F.lit(0), F.lit(30)), lambda step: _power(step) < count)
    double = lambda covered, step: F.transform(covered, lambda value, place: F.coalesce(
        combine(value, F.get(covered, place - _power(step))), value))
    return _with(values, lambda first: F.aggregate(steps(F.size(first)), first, double))


def _power(step: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), step)


def _spans(text: Column, pattern: str, kind: str, keep: Column | None = None) -> Column:
    """Spans of all matches of ``pattern`` (leftmost, not overlapping) in ``text``.

    Splitting at the matches gives the lengths between them; running sums of both
    give the positions. ``keep`` is an array of flags by match.
    """
    def place(matches: Column) -> Column:
        # The last piece of text has no match behind it.
        lengths = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, match: (
            F.length(gap) + F.coalesce(F.length(match), F.lit(0))).cast("bigint"))
        return F.zip_with(_running(lengths, lambda a, b: a + b), matches, lambda end, match: F.when(
            match.isNotNull(), F.struct((end - F.length(match)).alias("start"),
                                        F.lit(KINDS.index(kind)).alias("kind_no"), end.alias("end"))))

    found = _with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)
    if keep is not None:
        found = F.zip_with(found, keep, lambda span, kept: F.when(kept, span))
    # Most texts have no match: they cost one search and no splitting.
    return F.when(_has(text, pattern), F.filter(found, Column.isNotNull)).otherwise(F.array()).cast(_SPANS)


def clear_spans(text: Column) -> Column:
    """Spans of the secrets that need no other part, sorted by start and kind."""
    values = F.regexp_extract_all(text, F.lit(_ASSIGN), F.lit(1))
    long_enough = F.transform(values, lambda value: F.length(value) >= 6)
    return F.array_sort(F.concat(_spans(text, _ASSIGN, "assign", long_enough),
                                 _spans(text, _ACCESS, "access"), _spans(text, _HEX, "hex")))


def _parts(texts: DataFrame, role: str, spans: list[Column]) -> DataFrame:
    """One row per part of a role: text key and its span."""
    return texts.select("_key", F.explode(reduce(F.concat, spans)).alias(role))


def _bins(span: Column, more: int = 0) -> Column:
    """The scope-wide bins that a span touches, and ``more`` on either side."""
    return F.explode(F.sequence(F.floor(span["start"] / SCOPE) - more, F.floor(span["end"] / SCOPE) + more))


def _near(parts: DataFrame, role: str, others: DataFrame, other: str) -> DataFrame:
    """Interval join: the parts that have one of ``others`` of their text within the scope.

    The gap between two spans counts, as a token can be longer than the scope. A part
    comes once for each bin that it touches.
    """
    # Spans at most a scope apart touch bins at most one apart.
    parts = parts.select("_key", role, _bins(F.col(role)).alias("_bin"))
    reach = others.select("_key", F.col(other).alias("_other"), _bins(F.col(other), 1).alias("_bin"))
    close = ((parts[role]["start"] - reach["_other"]["end"] <= SCOPE)
             & (reach["_other"]["start"] - parts[role]["end"] <= SCOPE))
    return parts.join(reach, (parts["_key"] == reach["_key"]) & (parts["_bin"] == reach["_bin"])
                      & close, "left_semi")


def linked_spans(texts: DataFrame, text: str = "text") -> DataFrame:
    """(``_key``, ``_weak``): spans of weak parts that complete each other, by text.

    ``texts`` has ``_key``, which stands for the text, and the text. A token counts
    near an identifier, an identifier near a secret, and a server near both.
    """
    column = F.col(text)
    identifiers = _parts(texts, "identifier", [
        _spans(column, _LOGIN, "login"), _spans(column, _ACCESS, "access")])
    secrets = _parts(texts, "secret", [
        _spans(column, _TOKEN, "token"),
        F.filter(clear_spans(column), lambda s: s["kind_no"] != KINDS.index("access"))])
    servers = _parts(texts, "server", [_spans(column, _SERVER, "server")])
    secrets_near = _near(secrets, "secret", identifiers, "identifier")
    identifiers_near = _near(identifiers, "identifier", secrets, "secret")
    servers_near = _near(servers, "server", secrets_near, "secret")
    found = reduce(DataFrame.union, [part.select("_key", F.col(role).alias("span")) for part, role in (
        (secrets_near, "secret"), (identifiers_near, "identifier"), (servers_near, "server"))])
    return (found.where(F.col("span.kind_no") >= len(CLEAR_KINDS))
            .groupBy("_key").agg(F.collect_set("span").alias("_weak")))


def apart(weak: Column, clear: Column) -> Column:
    """The ``weak`` spans that overlap none of the ``clear`` ones."""
    spans = F.array_sort(F.concat(F.transform(weak, lambda s: s.withField("weak", F.lit(True))),
                                  F.transform(clear, lambda s: s.withField("weak", F.lit(False)))))
    edge = lambda name: lambda s: F.when(~s["weak"], s[name])
    # The furthest end of the clear spans before a place, and the nearest start of those after it.
    bounds = lambda spans: F.struct(
        spans.alias("spans"), _running(F.transform(spans, edge("end")), F.greatest).alias("ends"),
        F.reverse(_running(F.reverse(F.transform(spans, edge("start"))), F.least)).alias("starts"))
    alone = lambda known: F.transform(known["spans"], lambda s, place: F.when(
        s["weak"] & (s["start"] >= F.coalesce(F.get(known["ends"], place), s["start"]))
        & (s["end"] <= F.coalesce(F.get(known["starts"], place), s["end"])), s.dropFields("weak")))
    return F.filter(_with(_with(spans, bounds), alone), Column.isNotNull)


def with_secret_spans(df: DataFrame, text: str = "text", name: str = "spans") -> DataFrame:
    """``df`` with ``name``: every secret's (start, kind_no, end), sorted; empty for a null text.

    Only texts that hold both an identifier and a secret take part in the join; the
    others are not moved. Weak spans that overlap a clear one are left out.
    """
    column = F.coalesce(F.col(text), F.lit(""))
    mixed = ((_has(column, _LOGIN) | _has(column, _ACCESS))
             & (_has(column, _ASSIGN) | _has(column, _TOKEN) | _has(column, _HEX)))
    alone = df.where(~mixed).withColumn(name, clear_spans(column))
    # All columns of a row travel in one, so that no name can clash.
    column = F.coalesce(F.col(f"row.{text}"), F.lit(""))
    both = df.where(mixed).select(F.struct("*").alias("row")).withColumn("_key", F.sha2(column, 256))
    weak = linked_spans(both.groupBy("_key").agg(F.min(column).alias("_text")), "_text")
    joined = both.join(weak, "_key", "left").withColumn("_clear", clear_spans(column))
    found = F.when(F.col("_weak").isNull(), F.col("_clear")).otherwise(
        F.array_sort(F.concat("_clear", apart(F.col("_weak"), F.col("_clear")))))
    others = [F.col("row")[other].alias(other) for other in df.columns if other != name]
    return alone.unionByName(joined.select(*others, found.alias(name)))


def describe(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind_no"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[REDACTED]") -> Column:
    """``text`` with every span (sorted by start) replaced by ``mark``; overlaps give one mark."""
    # With four bytes a character, a piece is cut out without counting from the start of the text.
    known = F.struct(F.encode(text, "UTF-32").alias("wide"), spans.alias("spans"),
                     _running(F.transform(spans, lambda s: s["end"]), F.greatest).alias("ends"))

    def cut(known: Column) -> Column:
        piece = lambda start, end: F.decode(F.substring(
            known["wide"], (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")), "UTF-32")
        before = lambda place: F.coalesce(F.get(known["ends"], place - 1), F.lit(0).cast("bigint"))
        kept = F.transform(known["spans"], lambda s, place: F.when(
            s["start"] >= before(place), piece(before(place), s["start"])))
        rest = piece(before(F.size(known["spans"])), F.call_function("div", F.length(known["wide"]), F.lit(4)))
        return F.array_join(F.concat(F.filter(kept, Column.isNotNull), F.array(rest)), mark)

    return F.when(F.size(spans) > 0, _with(known, cut)).otherwise(text)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = with_secret_spans(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    count = lambda no: F.size(F.filter("spans", lambda s: s["kind_no"] == no)).cast("bigint")
    clear = F.filter("spans", lambda s: s["kind_no"] < len(CLEAR_KINDS))
    return found.select("doc_id", *(count(no).alias(f"n_{kind}") for no, kind in enumerate(CLEAR_KINDS)),
                        F.sha2(describe(clear), 256).alias("base_sha256"),
                        describe(F.col("spans")).alias("spans"))


def redact_documents(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Pipeline stage: every document, with its secrets replaced by a mark. Null texts stay null."""
    found = with_secret_spans(documents.select(F.struct("*").alias("document")), "document.text")
    text = redact(F.col("document.text"), F.col("spans"))
    length = F.length("text").cast(documents.schema["n_chars"].dataType)
    return (found.select("document", "spans", text.alias("text"))
            .select(F.col("document").withField("text", F.col("text")).withField(
                "n_chars", F.when(F.size("spans") > 0, length).otherwise(F.col("document.n_chars")))
                .alias("document"))
            .select("document.*"))
