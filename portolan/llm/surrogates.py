"""Replaces personal data and secrets with keyed surrogates, using Spark expressions only.

A surrogate keeps the type, length, letter case, script and punctuation of what
it stands for, a given name's gender but not its length, and depends only on the entity and a
secret key. One entity therefore has one surrogate in all documents. A check
over all entities makes sure that no two share a surrogate and that none equals
an entity that really occurs.

People are found by a title before their name. Given and family names are
entities of their own, and every mention of one in the same document is
replaced, with or without a title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.columns import set_aside, stored

MALE, FEMALE = "Mr|Herr|Monsieur|Señor|Sr|г-н", "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|г-жа"
NEUTRAL = "Dr|Prof|Professor"
TITLE = rf"(?:{MALE}|{FEMALE}|{NEUTRAL})\.? "
MALE_NAMES = "Adam Boris Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leon Marc Noah Oscar Paul Rolf Simon Tom Victor".split()
FEMALE_NAMES = "Anna Berta Clara Diana Emma Flora Greta Helen Ida Julia Karin Laura Maria Nora Olga Paula Rosa Sara Tina Vera".split()
#: What counts as an entity, the first pattern that fits. Lookarounds keep each from starting inside a longer token.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "phone": r"(?<![\p{L}\p{N}+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)"
             r"|(?<![\p{L}\p{N}+])\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)|(?<![\p{L}\p{N}.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\d.-]\d)",
    "address": r"(?<![\p{L}\p{N}.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\p{N}]|\.\d)",
    "key": r"(?<![\p{L}\p{N}])AKIA[A-Z0-9]{16}(?![\p{L}\p{N}])|(?<![\p{L}\p{N}])[0-9A-Fa-f]{32,128}(?![\p{L}\p{N}])"
           r"|(?<=[=:\s\"'])(?<=[=:][ \t]{0,4}[\"']?)(?<=(?i:password|passwd|secret|api_key|token)[\"']?[ \t]{0,4}[=:][ \t]{0,4}[\"']?)(?=[^\s\"'=:]*[\p{L}\p{N}])[^\s\"'=:]{6,}",
    "account": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "card": r"(?<![\p{L}\p{N}])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?![\p{L}\p{N}])",
    "number": r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}-])",
}
ENTITY = "|".join(PATTERNS.values())
NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}+(?:['’-]?\p{Lu}\p{Ll}+)*(?![\p{L}\p{N}])"
ANY_NAME = rf"(?<![\p{{L}}\p{{N}}]){NAME}"
TITLED = rf"(?<![\p{{L}}\p{{N}}])(?:{TITLE})+{NAME}(?: {NAME}){{0,2}}"
#: The start and end of an entity that stay: country codes, issuers, key types; of a mail address its last part, and the whole domain of a provider that many people share.
FIXED_START = (r"^(?![0-9A-Fa-f]{32,}$)(AKIA|\+\d{1,3}(?=[ .(-])|[A-Z]{2}(?=\d{2} ?[A-Z0-9]{4})|\d(?=[\d -]{12,}$))")
PROVIDERS = "aol|example|gmail|gmx|googlemail|hotmail|icloud|live|mail|msn|outlook|proton|protonmail|web|yahoo|yandex"
FIXED_END = rf"([.@](?:{PROVIDERS})\.\p{{L}}{{2,}}|\.\p{{L}}{{2,}})$"
ALPHABETS = {"a-f": "abcdef", "A-F": "ABCDEF", "0-9": "0123456789", "aeiou": "aeiou", "a-z": "bcdfghjklmnpqrstvwxyz", "AEIOU": "AEIOU",
             "A-Z": "BCDFGHJKLMNPQRSTVWXYZ", "а-я": "абвгдежзиклмнопрстуфхцчшэюя", "А-Я": "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ"}


def find_entities(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))


def find_names(text: Column) -> Column:
    """The names after titles, each with its ``kind``: family, or for given names female, male or, where no title tells, any."""
    def parts(titled: Column) -> Column:
        names = F.split(F.regexp_replace(titled, rf"^(?:{TITLE})+", ""), " ")
        given = (F.when(titled.rlike(rf"^(?:{TITLE})*?(?:{FEMALE})\.? "), F.lit("female"))
                 .when(titled.rlike(rf"^(?:{TITLE})*?(?:{MALE})\.? "), F.lit("male")).otherwise(F.lit("any")))
        return F.transform(names, lambda name, i: F.struct(
            name.alias("entity"), F.when(i < F.size(names) - 1, given).otherwise(F.lit("family")).alias("kind")))

    return F.flatten(F.transform(F.regexp_extract_all(text, F.lit(TITLED), F.lit(0)), parts))


def surrogate(entity: Column, key: str, attempt: Column) -> Column:
    """The replacement of ``entity``; another ``attempt`` gives another one.

    From the fourth attempt on it is longer than the entity, and more so each
    time, so that there is a free one however many entities look alike.
    """
    digest = F.sha2(F.concat_ws("\n", F.lit(key), attempt.cast("string"), entity), 512)

    def draw(i: Column, among: Column) -> Column:
        """A number below ``among`` for place ``i``."""
        return (F.conv(F.substring(digest, (i * 3) % 120 + 1, F.lit(8)), 16, 10).cast("long") % among).cast("int")

    start, end = F.regexp_extract(entity, FIXED_START, 1), F.when(
        F.contains(entity, F.lit("@")), F.regexp_extract(entity, FIXED_END, 1)).otherwise(F.lit(""))
    middle = F.substring(entity, F.length(start) + 1, F.length(entity) - F.length(start) - F.length(end))
    hexadecimal = entity.rlike("^[0-9A-Fa-f]{6,}$")

    def replaced(c: Column, i: Column) -> Column:
        out = F
        for kind, letters in ALPHABETS.items():
            fits = c.rlike(f"[{kind}]")
            out = out.when(hexadecimal & fits if kind in ("a-f", "A-F") else fits, F.substring(F.lit(letters), draw(i, F.lit(len(letters))) + 1, F.lit(1)))
        return out.when(c.rlike(r"\p{L}"), F.substring(F.lit(ALPHABETS["a-z"]), draw(i, F.lit(21)) + 1, F.lit(1))).otherwise(c)

    more = F.transform(F.sequence(F.lit(20), F.lit(19) + F.least(F.lit(32), F.pow(F.lit(2), attempt - 3).cast("int"))), lambda i: replaced(
        F.when(hexadecimal | middle.rlike("[a-z]"), F.lit("b")).when(middle.rlike("[A-Z]"), F.lit("B")).when(middle.rlike("[0-9]"), F.lit("0")).otherwise(F.lit("b")), i))
    longer = F.when(attempt >= 3, F.array_join(more, "")).otherwise(F.lit(""))
    general = F.concat(start, F.array_join(F.transform(F.split(middle, ""), replaced), ""), longer, end)
    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (draw(i, F.lit(223)) + 1).cast("string")), ".")

    return F.when(entity.rlike(r"^(\d+\.){3}\d+$"), F.concat(octets, longer)).otherwise(general)


def named(entity: Column, kind: Column, key: str, attempt: Column) -> Column:
    """The replacement of an entity of a ``kind``, which is ``other`` for all but names."""
    other = surrogate(entity, key, attempt)
    digest = F.crc32(F.sha2(F.concat_ws("\n", F.lit(key), attempt.cast("string"), entity), 512))

    def given(names: list[str]) -> Column:
        name = F.element_at(F.array(*map(F.lit, names)), (digest % len(names)).cast("int") + 1)
        return F.concat(name, F.substring(other, F.length(entity) + 1, F.length(other)))

    return F.when(kind == "female", given(FEMALE_NAMES)).when(kind == "male", given(MALE_NAMES)).when(
        kind == "any", given(sorted(MALE_NAMES + FEMALE_NAMES))).otherwise(other)


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """``entity``, ``kind`` and ``surrogate`` for distinct entities, without two equal surrogates or one that is an entity.

    ``entities`` may have a column ``kind`` that tells names. A given name that
    women and men bear is two entities.
    """
    kind = F.col("kind") if "kind" in entities.columns else F.lit("other")
    table = stored(entities.select("entity", kind.alias("kind"), F.lit(0).alias("attempt"),
                                   named(F.col("entity"), kind, key, F.lit(0)).alias("surrogate")), "surrogates")
    while True:
        owners = table.groupBy("surrogate").agg(F.min(F.struct("entity", "kind")).alias("owner"))
        real = table.select(F.col("entity").alias("surrogate"), F.lit(True).alias("real")).distinct()
        judged = table.join(owners, "surrogate").join(real, "surrogate", "left").withColumn(
            "clash", (F.struct("entity", "kind") != F.col("owner")) | F.col("real").isNotNull())
        if judged.where("clash").isEmpty():
            return table.select("entity", "kind", "surrogate")
        attempt = F.col("attempt") + F.col("clash").cast("int")
        table = stored(judged.select("entity", "kind", attempt.alias("attempt"), F.when(F.col("clash"), named(
            F.col("entity"), F.col("kind"), key, attempt)).otherwise(F.col("surrogate")).alias("surrogate")), "surrogates")


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced, and ``n_entities``, the number of replacements.

    NULL and empty texts stay as they are, as does all text around entities.
    Repeated rows are replaced alike. ``key`` should be secret: whoever knows it
    can test guesses. Digits of card numbers are drawn freely, so a check digit
    need not hold. A column ``n_entities`` of ``docs`` is replaced.
    """
    docs = docs.drop("n_entities")
    others = F.transform(find_entities(F.col("text")), lambda e: F.struct(e.alias("entity"), F.lit("other").alias("kind")))

    def one_kind(found: Column) -> Column:
        """Names found under several titles in one text are one person's: the kind that is last in the alphabet counts."""
        return F.filter(found, lambda e: (e["kind"] == "other") | ~F.exists(found, lambda o: (
            (o["entity"] == e["entity"]) & (o["kind"] != "other") & (o["kind"] > e["kind"]))))

    found = stored(docs.select("doc_id", F.xxhash64("text").alias("_text"), one_kind(F.array_distinct(F.concat(others, find_names(F.col("text"))))).alias("found"))
                   .where(F.size("found") > 0), "entities")
    each = found.select("doc_id", "_text", F.inline("found"))
    table = surrogate_table(each.select("entity", "kind").distinct(), key)
    pair = F.struct("entity", "surrogate")
    maps = each.join(table, ["entity", "kind"]).groupBy(F.col("doc_id").alias("_id"), F.col("_text").alias("_hash")).agg(
        F.map_from_entries(F.collect_set(F.when(F.col("kind") == "other", pair))).alias("_map"),
        F.map_from_entries(F.collect_set(F.when(F.col("kind") != "other", pair))).alias("_names"))
    rows = set_aside(docs, "_id", "_hash", "_map", "_names")
    joined = rows.join(maps, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")
    present = F.when(F.col("_map").isNotNull(), find_entities(F.col("text")))
    between = F.split("text", ENTITY, -1)
    has_names = F.size("_names") > 0

    def names_in(part: Column) -> Column:
        return F.regexp_extract_all(part, F.lit(ANY_NAME), F.lit(0))

    def renamed(part: Column) -> Column:
        """Text between other entities, with the document's names replaced."""
        return F.array_join(F.transform(F.arrays_zip(F.split(part, ANY_NAME, -1).alias("before"), names_in(part).alias("name")), lambda x: F.concat(
            x["before"], F.coalesce(F.element_at(F.col("_names"), x["name"]), x["name"], F.lit("")))), "")

    text = F.array_join(F.transform(F.arrays_zip(between.alias("before"), present.alias("entity")), lambda x: F.concat(
        F.when(has_names, renamed(x["before"])).otherwise(x["before"]), F.coalesce(F.element_at(F.col("_map"), x["entity"]), F.lit("")))), "")
    n_names = F.when(has_names, F.size(F.filter(F.flatten(F.transform(between, names_in)), lambda n: F.map_contains_key("_names", n)))).otherwise(0)
    return joined.select(*[F.when(F.col("_map").isNotNull(), text).otherwise(F.col("text")) if c == "text" else rows[c] for c in rows.columns],
                         F.coalesce(F.size(present) + n_names, F.lit(0)).cast("long")).toDF(*docs.columns, "n_entities")
