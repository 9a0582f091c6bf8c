"""Replace private data in texts by surrogates that look alike.

E-mail addresses, phone, card and social security numbers, IP addresses, secret
keys and names after a title are found by one pattern. Each distinct value gets
one surrogate for the whole corpus, so what referred to the same person or
address before still does. A surrogate follows from the value and a secret key
and keeps its kind, format, script and, by the title, gender. Given and family names
have surrogates of their own, which also replace them where the same document
mentions them without a title.

Two values might get the same surrogate, or one that is itself somebody's value.
The distinct values are checked for that, and those in conflict draw again until
none is left. Only built-in Spark functions are used.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitstop.session import fresh_folder, remove_folder

MALE = ("Mr", "Herr", "Monsieur", "Señor", "Господин")
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Госпожа")

KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,}+|(?:AKIA|ghp_|sk-)[0-9A-Za-z]{16,}+)(?![0-9A-Za-z])",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])",
    "phone": r"(?<![0-9+])(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])|(?<![0-9+])\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,5}(?![0-9])"
    # Without country code or brackets: 555-123-4567, 01 23 45 67 89, 030 1234567; no card number or part of a longer one.
    r"|(?<![0-9+])(?<![0-9][.-])(?![0-9]{4}(?:[ -][0-9]{4}){3}(?![0-9]))(?:(?:1[ .-])?[2-9][0-9]{2}(?:-[0-9]{3}-|\.[0-9]{3}\.| [0-9]{3} )[0-9]{4}"
    r"|0[1-9](?:[ .-][0-9]{2}){4}|0[0-9]{2,4}[ /-][0-9]{3,4}[ -]?[0-9]{3,4})(?!-?[0-9])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])",
    "name": rf"(?<!\p{{L}})(?:{'|'.join(MALE + FEMALE)})\.? \p{{Lu}}\p{{Ll}}++(?: \p{{Lu}}\p{{Ll}}++)?",
}
_NUMBERS = "|".join(KINDS[k] for k in ("ip", "phone", "ssn", "card"))
# What a match can start with is asked first, since most places in a text start none.
PATTERN = f"({KINDS['email']}|{KINDS['secret']}|(?=[0-9+(])(?:{_NUMBERS})|(?=[{''.join(sorted({t[0] for t in MALE + FEMALE}))}]){KINDS['name']})"

# Names are looked up by their parts, each a role and a word: "female Anna", "family Bell".
ROLE = "^(?:male|female|family) "
NAME_WORD = r"(?<![\p{L}\p{N}])(\p{Lu}\p{Ll}++)(?![\p{L}\p{N}])"

# A text is marked once: MARK stands around each value. Marks that a text has itself are written as ESCAPE and a second sign.
MARK, ESCAPE, ESCAPED_MARK, ESCAPED_ESCAPE = "\ue000", "\ue001", "\ue002", "\ue003"

# Which letters stand in for a letter of the same script and case.
LETTERS = {
    r"[0-9]": "0123456789",
    r"[\p{IsLatin}&&\p{Lu}]": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    r"\p{IsLatin}": "abcdefghijklmnopqrstuvwxyz",
    r"[\p{IsCyrillic}&&\p{Lu}]": "АБВГДЕЖЗИКЛМНОПРСТУФХЭЮЯ",
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхэюя",
    r"[\p{IsGreek}&&\p{Lu}]": "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω",
    r"\p{IsArabic}": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטיכלמנסעפצקרשת",
    r"\p{IsHangul}": "가나다라마바사아자차카타파하고노도로모보소",
    r"\p{L}": "山川田中林木水火土金日月石花鳥風雪空海星",
}
GIVEN_NAMES = {
    ("male", False): ["James", "Paul", "Martin", "Oscar", "Felix", "Victor", "Hugo", "Simon", "Daniel", "Adrian"],
    ("female", False): ["Anna", "Clara", "Julia", "Laura", "Nora", "Sofia", "Emma", "Eva", "Maria", "Lucia"],
    ("male", True): ["Иван", "Пётр", "Олег", "Павел", "Антон", "Борис", "Денис", "Игорь", "Максим", "Юрий"],
    ("female", True): ["Анна", "Мария", "Ольга", "Елена", "Ирина", "Нина", "Вера", "Дарья", "Юлия", "Софья"],
}
# After so many attempts an address is taken from a crowded format, and its surrogates grow.
CROWDED = 5
SYLLABLES = {False: "bar den fel gor han kel lan mor nev pol rin sat tol van wes".split(), True: "бар ден фел гор ган кел лан мор нев пол рин сат тол ван вес".split()}


def _draw(seed: Column, i: Column | int, n: int) -> Column:
    """A number below ``n`` that follows from the seed and cannot be traced back to it."""
    part = F.sha2(F.concat_ws("|", seed, (i if isinstance(i, Column) else F.lit(i)).cast("string")), 256)
    return (F.conv(F.substring(part, 1, 8), 16, 10).cast("long") % n).cast("int")


def _scrambled(value: Column, seed: Column) -> Column:
    """Every digit and letter replaced by one of its script and case; all else stays."""

    def one(char: Column, i: Column) -> Column:
        new = char
        for letters, pool in reversed(LETTERS.items()):
            new = F.when(char.rlike(f"^{letters}$"), F.substring(F.lit(pool), _draw(seed, i, len(pool)) + 1, F.lit(1))).otherwise(new)
        return new

    return F.array_join(F.transform(F.split(value, ""), one), "")


def _pick(pool: list[str], at: Column) -> Column:
    return F.get(F.array(*[F.lit(x) for x in pool]), at)


def _is_name(value: Column) -> Column:
    return value.rlike(r"^\p{L}+\.? ")


def _parts(value: Column) -> Column:
    """What has a surrogate of its own: the given and the family name, or the whole of any other value."""
    words = F.split(value, " ")
    gender = F.when(F.regexp_replace(F.get(words, F.lit(0)), r"\.$", "").isin(*MALE), "male ").otherwise("female ")
    family = F.concat(F.lit("family "), F.element_at(words, -1))
    return F.when(~_is_name(value), F.array(value)).when(F.size(words) > 2, F.array(F.concat(gender, F.get(words, F.lit(1))), family)).otherwise(F.array(family))


def _other_name(part: Column, seed: Column, attempt: Column) -> Column:
    """A given name becomes one of the same gender, or several in one if those are used up; a family name is made of syllables."""
    cyrillic = part.rlike(r"\p{IsCyrillic}$")
    name = F.lit("")
    for script in (False, True):
        syllables = F.transform(F.sequence(F.lit(0), attempt + 2), lambda i: _pick(SYLLABLES[script], _draw(seed, i + 10, 15)))
        name = F.when((cyrillic == script) & part.startswith("family "), F.initcap(F.array_join(syllables, ""))).otherwise(name)
        for gender in ("male", "female"):
            given = F.transform(F.sequence(F.lit(0), attempt), lambda i: _pick(GIVEN_NAMES[gender, script], _draw(seed, i + 1, 10)))
            name = F.when((cyrillic == script) & part.startswith(f"{gender} "), F.initcap(F.array_join(given, ""))).otherwise(name)
    return F.concat(F.regexp_extract(part, ROLE, 0), name)


def _surrogate(value: Column, kind: Column, attempt: Column, key: str) -> Column:
    # The case of an address is no part of the identity.
    same = F.when(kind == "email", F.lower(value)).otherwise(value)
    seed = F.sha2(F.concat_ws("|", F.lit(key), kind, same, attempt.cast("string")), 256)
    octets = F.array_join(F.transform(F.split(value, r"\."), lambda _, i: _draw(seed, i, 254).cast("int") + 1), ".")
    ending = F.regexp_extract(value, r"(\.[\p{L}\p{N}-]+)$", 1)
    longer = F.substring(F.translate(F.sha2(F.concat(seed, F.lit("longer")), 512), "0123456789", "ghijklmnop"), F.lit(1), F.greatest(attempt - CROWDED, F.lit(0)))
    address = F.concat(longer, _scrambled(F.regexp_replace(value, r"\.[\p{L}\p{N}-]+$", ""), seed), ending)
    country = F.regexp_extract(value, r"^(\+[0-9]{1,3}(?=[ .(-]))?", 1)
    phone = F.concat(country, _scrambled(F.substring(value, F.length(country) + 1, F.length(value)), seed))
    digits = F.concat(*[F.sha2(F.concat(seed, F.lit(str(i))), 512) for i in range(2)])
    hexadecimal = (kind == "secret") & value.rlike(r"^[0-9a-f]{1,256}$")
    return (
        F.when(hexadecimal, F.substring(digits, F.lit(1), F.length(value))).when(kind == "ip", octets).when(kind == "email", address).when(kind == "phone", phone)
        .when(kind == "name", _other_name(value, seed, attempt)).otherwise(_scrambled(value, seed))
    )


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def surrogates(values: DataFrame, key: str, folder: str) -> DataFrame:
    """(value, kind, surrogate) for distinct values, names by their parts: no surrogate occurs twice or among the values.

    Only given names may be among them, as another's; with the family name they are nobody's. Each round
    of drawing is kept in ``folder``.
    """
    kind = F.lit("name")
    for name, pattern in reversed((KINDS | {"name": f"{ROLE}.*"}).items()):
        kind = F.when(F.col("value").rlike(f"^(?:{pattern})$"), F.lit(name)).otherwise(kind)
    typed = values.select("value", kind.alias("kind"), F.lit(0).alias("attempt"))
    for round_ in count():
        drawn = _stored(typed.withColumn("surrogate", _surrogate(F.col("value"), F.col("kind"), F.col("attempt"), key)), f"{folder}/drawn-{round_}")
        # Values that only differ in case may share one surrogate; else the first keeps it.
        owners = drawn.groupBy("surrogate").agg(F.min("value").alias("owner"))
        taken = values.select(F.col("value").alias("surrogate"), F.lit(True).alias("taken"))
        given = F.col("value").rlike("^(?:male|female) ")
        judged = _stored(drawn.join(owners, "surrogate").join(taken, "surrogate", "left").withColumn(
            "again", (F.coalesce("taken", F.lit(False)) & (~given | (F.col("surrogate") == F.col("value")))) | (F.lower("owner") != F.lower("value"))
        ), f"{folder}/judged-{round_}")
        if judged.where("again").isEmpty():
            return judged.select("value", "kind", "surrogate")
        typed = judged.select("value", "kind", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def _pieces(text: Column) -> Column:
    """The text cut at its private values, which are every second piece."""
    escaped = F.replace(F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE + ESCAPED_ESCAPE)), F.lit(MARK), F.lit(ESCAPE + ESCAPED_MARK))
    return F.split(F.regexp_replace(escaped, PATTERN, f"{MARK}$1{MARK}"), MARK)


def _mentioned(new: Column, word: Column) -> Column:
    """The surrogate of a word that is part of a name in the document, else null."""
    return F.coalesce(*[F.try_element_at(new, F.concat(F.lit(f"{role} "), word)) for role in ("family", "female", "male")])


def _renamed(piece: Column, new: Column) -> Column:
    """Text between private values with surrogates for the names it mentions."""
    words = F.split(F.regexp_replace(piece, NAME_WORD, f"{MARK}$1{MARK}"), MARK)
    return F.array_join(F.transform(words, lambda w, i: F.when(i % 2 == 1, F.coalesce(_mentioned(new, w), w)).otherwise(w)), "")


def _joined(pieces: Column) -> Column:
    text = F.array_join(pieces, "")
    return F.replace(F.replace(text, F.lit(ESCAPE + ESCAPED_MARK), F.lit(MARK)), F.lit(ESCAPE + ESCAPED_ESCAPE), F.lit(ESCAPE))


def without_private_data(docs: DataFrame, key: str) -> DataFrame:
    """Every document with surrogates for its private data: doc_id, text and n_replaced.

    Takes ``doc_id`` and ``text`` of ``docs``; other columns are not read. The same ``key`` gives the same
    surrogates for the same corpus. A null text stays null, and an empty one empty. Repeated rows are
    changed alike, also rows without an id. An empty table gives an empty result. ``n_replaced`` counts
    mentions of names too. What is written on the way, which holds the private data in the clear, is removed
    before this returns.
    """
    spark = docs.sparkSession
    working, result = fresh_folder(spark, "private"), fresh_folder(spark, "surrogates")
    docs.select("doc_id", _pieces(F.col("text")).alias("pieces")).select(
        "*", F.coalesce(F.floor(F.size("pieces") / 2), F.lit(0)).cast("long").alias("n_replaced")
    ).write.parquet(f"{working}/cut")
    cut = spark.read.parquet(f"{working}/cut")
    values = F.array_distinct(F.filter("pieces", lambda _, i: i % 2 == 1))
    found = _stored(
        cut.where("n_replaced > 0").select("doc_id", F.explode(F.array_distinct(F.flatten(F.transform(values, _parts)))).alias("value")), f"{working}/found"
    )
    known = surrogates(found.select("value").distinct(), key, working)
    per_document = (
        found.join(known, "value")
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(
            F.map_from_entries(F.collect_set(F.struct("value", F.regexp_replace("surrogate", ROLE, "").alias("surrogate")))).alias("new"),
            F.max(F.col("kind") == "name").alias("named"),
        )
    )
    new = F.col("new")

    def replaced(value: Column) -> Column:
        title = F.when(_is_name(value), F.substring_index(value, " ", 1))
        return F.concat_ws(" ", title, F.transform(_parts(value), lambda part: F.element_at(new, part)))

    between = F.array_join(F.filter("pieces", lambda _, i: i % 2 == 0), MARK)
    mentions = F.size(F.filter(F.regexp_extract_all(between, F.lit(NAME_WORD)), lambda w: _mentioned(new, w).isNotNull()))
    rebuilt = F.transform("pieces", lambda p, i: F.when(i % 2 == 1, replaced(p)).when(F.col("named"), _renamed(p, new)).otherwise(p))
    # Only documents with private data are shuffled.
    changed = cut.where("n_replaced > 0").join(per_document, F.col("doc_id").eqNullSafe(F.col("_doc"))).select(
        "doc_id", rebuilt.alias("pieces"), (F.col("n_replaced") + F.when(F.col("named"), mentions).otherwise(0)).alias("n_replaced")
    )
    whole = changed.unionByName(cut.where("n_replaced <= 0")).select("doc_id", _joined(F.col("pieces")).alias("text"), "n_replaced")
    written = _stored(whole, result)
    remove_folder(spark, working)
    return written
