"""Surrogates for personal data: the same entity gets the same stand-in everywhere.

Detected are email addresses, phone numbers, card, bank account and social
security numbers, IP addresses, credentials (access keys, ``password=`` and
``token=`` values) and names that follow a title or a phrase such as "my name
is".  A stand-in keeps the kind and the format: digits become
digits and letters letters of the same case, addresses stay addresses, and a
name keeps its script and the gender that its title gives.  It is drawn from
a keyed hash, so that without the key it can't be traced back.

Names are drawn for word by word, so that "Mr John Smith" and "Mr Smith" keep
a surname in common, and the words of a name are replaced wherever else they
stand in the same text, with or without a title, unless they are ordinary
words too.

All distinct entities are drawn for together.  Where two get the same
stand-in, or one gets a string that is itself an entity, one of them draws
again until all differ.

Everything is built-in column functions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.llm.tables import bound, documents, stage

MALE_TITLES = ("Mr", "Mister", "Sir", "Herr", "Monsieur", "Señor", "Don", "Г-н", "Господин", "Κύριος")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Señora", "Señorita", "Doña", "Г-жа", "Госпожа", "Κυρία")
NEUTRAL_TITLES = ("Dr", "Prof", "Professor", "Mx")
#: What people say before their own name.
INTRODUCTIONS = ("My name is", "my name is", "Mein Name ist", "mein Name ist", "Ich heiße", "ich heiße", "Je m'appelle", "je m'appelle", "Me llamo", "me llamo", "Mi nombre es", "mi nombre es")
#: Words that stand after a name or are names themselves, and are no part of a name for being written with a capital.
ORDINARY = (
    "The A An This That These Those He She It They We You I His Her Its Their And Or But Nor So Yet As If When While Then Than Who Whom Which What Where Why How"
    " Of In On At To For From By With Without Into Over Under After Before About Against Between Is Was Are Were Be Been Has Had Have Do Does Did Will Would Can Could"
    " May Might Must Shall Should Not Never Also Only Said Says Went Goes Came Comes Made Makes Took Takes Gave Gives Got Gets Told Tells Asked Asks Left Leaves Met"
    " Meets Won Wins Lost Loses Died Dies Wrote Writes Spoke Speaks Thinks Thought Wants Wanted Und Oder Aber Der Die Das Ist War Hat Et Ou Mais Le La Les Est Y El Los Es Fue"
).split()

#: Given names by script and gender.
NAMES = {
    "latin_m": ("Adam", "Bruno", "David", "Emil", "Felix", "Hugo", "Ivan", "Jonas", "Leon", "Martin", "Oscar", "Paul", "Robert", "Simon", "Thomas", "Victor"),
    "latin_f": ("Alice", "Berta", "Clara", "Diana", "Emma", "Flora", "Helen", "Irene", "Julia", "Laura", "Maria", "Nora", "Olga", "Paula", "Sara", "Vera"),
    "latin_x": ("Alex", "Andrea", "Ariel", "Charlie", "Dominique", "Jamie", "Kim", "Robin"),
    "cyrillic_m": ("Андрей", "Борис", "Виктор", "Иван", "Максим", "Николай", "Павел", "Сергей"),
    "cyrillic_f": ("Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Татьяна"),
    "greek_m": ("Αλέξης", "Γιώργος", "Δημήτρης", "Κώστας", "Μιχάλης", "Νίκος", "Πέτρος", "Σταύρος"),
    "greek_f": ("Άννα", "Βασιλική", "Δήμητρα", "Ελένη", "Ιωάννα", "Κατερίνα", "Μαρία", "Σοφία"),
}
#: Syllables that surnames are made of.
SYLLABLES = {
    "latin": ("ba", "den", "fi", "gor", "hal", "kel", "lan", "mor", "ne", "ril", "sta", "ton", "var", "win", "yor", "zel"),
    "cyrillic": ("ба", "вол", "гор", "дан", "жел", "зор", "кар", "лен", "мир", "нов", "пет", "рос", "сам", "тар", "фед", "чер"),
    "greek": ("βα", "γορ", "δη", "θεο", "καλ", "λαμ", "μαν", "νικ", "παν", "ρο", "σαβ", "τσι", "φιλ", "χρι", "ψα", "ζερ"),
}


TITLES = "|".join(MALE_TITLES + FEMALE_TITLES + NEUTRAL_TITLES)
#: What stands before a name.
CALLED = rf"(?<=\b(?:(?:{TITLES})\.?|{'|'.join(INTRODUCTIONS)}) )"

#: Kinds in the order in which they are looked for; a name is taken without its title.
PATTERNS = {
    "email": r"(?<![\w.+-])[A-Za-z0-9][\w.+%-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![\w-])",
    "secret": r"\bAKIA[0-9A-Z]{16}\b|(?i:(?<=\bpassword=)|(?<=\btoken = \")|(?<=\btoken=)|(?<=\bapi_key=)|(?<=\bsecret=))[A-Za-z0-9+/_-]{8,256}",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "ipv6": r"(?<![\w:.])(?=[A-Fa-f:]{0,30}\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])",
    "iban": r"(?<![\w-])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\w-])",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w-])3[47]\d\d[ -]?\d{6}[ -]?\d{5}(?![\w-])|(?<![\w-])\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}(?![\w-])",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\w)|(?<![\w-])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?![\w-])|(?<![\w-])0\d{2,4}[ -]\d{3,4}[ -]?\d{3,4}(?![\w-])",
    # The capital is looked for first: only there is it worth looking back for a title.
    "name": rf"(?=\p{{Lu}}){CALLED}\p{{Lu}}\p{{L}}+(?: (?!(?:{'|'.join(ORDINARY)})\b)\p{{Lu}}\p{{L}}+)?",
}
ANY = "|".join(p.replace(r"([ -]?)", r"(?<gap>[ -]?)").replace(r"\1", r"\k<gap>") for p in PATTERNS.values())
#: The title before an entity, which one match takes with it.  All titles begin with a capital, which is quick to look for.
TITLED = rf"(?=\p{{Lu}})\b(?:{TITLES})\.? "
MATCH = rf"(?:{TITLED})?(?:{ANY})"
#: A name as ``PATTERNS`` finds it: a surname, or a given name and a surname.
NAME = r"^\p{Lu}\p{L}+( \p{Lu}\p{L}+)?$"
#: Between letters and all else.
EDGE = r"(?<=\p{L})(?!\p{L})|(?<!\p{L})(?=\p{L})"
#: Rounds of drawing in the entity's own format; what is left then gets a longer one.
ROUNDS = 8


def may_hold(text: Column) -> Column:
    """Whether ``text`` has something that every match of ``ANY`` has.

    Each test begins with a character that few places in a text have.  As
    alternatives of one pattern they would all be tried at every character.
    """
    return (
        text.contains("@")
        | text.contains("AKIA")
        | text.rlike(r"\d(?:[ .-]?\d\d|\.\d{1,3}\.\d)")
        | text.rlike(r":(?<=[0-9A-Fa-f]:)(?::?[0-9A-Fa-f]{1,4}:|:[0-9A-Fa-f])")
        | (text.contains("=") & text.rlike(r"(?i:password=|token ?=|api_key=|secret=)"))
        | text.rlike(rf" (?=\p{{Lu}}){CALLED}")
    )


def kind_of(entity: Column) -> Column:
    out = F.lit("name")
    for kind, pattern in list(PATTERNS.items())[-2::-1]:
        # Secrets are told by what stands before them, so they come last here.
        shape = r"AKIA[0-9A-Z]{16}" if kind == "secret" else pattern
        out = F.when(entity.rlike(f"^(?:{shape})$"), kind).otherwise(out)
    return F.when((out == "name") & ~entity.rlike(NAME), "secret").otherwise(out)


def checked(entity: Column) -> Column:
    """Whether the check digits of a bank account number are right (ISO 7064, modulo 97)."""
    account = F.regexp_replace(entity, " ", "")
    turned = F.split(F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 4)), "")
    letter = lambda c: F.ascii(c) - 55

    def remainder(rest: Column, c: Column) -> Column:
        return F.when(c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97).when(c != "", (rest * 100 + letter(c)) % 97).otherwise(rest)

    return F.aggregate(turned, F.lit(0), remainder) == 1


def secret_key(spark: SparkSession) -> str:
    """The key in the setting ``spark.daypanel.surrogates.key``, or else a new one, which nobody can test guesses with."""
    return spark.conf.get("spark.daypanel.surrogates.key", None) or secrets.token_hex(16)


def _digits(seed: Column, n: int) -> Column:
    """A number below ``n`` from a hash in hexadecimal."""
    return F.pmod(F.conv(F.substring(seed, 1, 12), 16, 10).cast("bigint"), F.lit(n))


def same_format(text: Column, seed: Column, letters: int = 26) -> Column:
    """``text`` with other digits and other ones of the first ``letters`` letters: case and all other characters stay."""
    characters = F.split(text, "")

    def other(c: Column, i: Column) -> Column:
        draw = F.pmod(F.xxhash64(seed, i), F.lit(1 << 20))
        return (
            F.when(c.between("0", "9"), F.pmod(draw, F.lit(10)).cast("string"))
            .when(c.between("a", "z"), F.char(F.pmod(draw, F.lit(letters)) + 97))
            .when(c.between("A", "Z"), F.char(F.pmod(draw, F.lit(letters)) + 65))
            .otherwise(c)
        )

    return F.array_join(F.transform(characters, other), "")


def _pick(words: tuple[str, ...], seed: Column, salt: int) -> Column:
    return F.get(F.array(*map(F.lit, words)), F.pmod(F.xxhash64(seed, F.lit(salt)), F.lit(len(words))).cast("int"))


def _name(entity: Column, gender: Column, seed: Column, turn: int) -> Column:
    """A surname, or a given name if ``gender`` is set (x: unknown).  There are few given names, so later turns add syllables."""
    out = None
    for script, test in (("latin", ""), ("greek", r"^\p{IsGreek}"), ("cyrillic", r"^\p{IsCyrillic}")):
        given = F.when(gender == "m", _pick(NAMES[f"{script}_m"], seed, 1)).when(gender == "f", _pick(NAMES[f"{script}_f"], seed, 1))
        given = given.otherwise(_pick(NAMES.get(f"{script}_x", NAMES[f"{script}_m"] + NAMES[f"{script}_f"]), seed, 1))
        given = F.concat(given, *[_pick(SYLLABLES[script], seed, k) for k in range(6, 6 + min(turn, 4))])
        surname = F.initcap(F.concat(*[_pick(SYLLABLES[script], seed, k) for k in range(2, 6)]))
        word = F.when(gender.isNotNull(), given).otherwise(surname)
        out = word if out is None else F.when(entity.rlike(test), word).otherwise(out)
    return out


def draw(kind: Column, entity: Column, gender: Column, key: str, turn: int) -> Column:
    """The stand-in that ``entity`` gets in its ``turn``-th draw."""
    seed = F.sha2(F.concat_ws("|", F.lit(key), F.lit(str(turn)), kind, entity), 256)
    at = F.instr(entity, "@")
    spare = "" if turn < ROUNDS else "x"
    longer = F.when(F.lit(turn >= ROUNDS), F.substring(seed, 20, 16)).otherwise(F.lit(""))
    octet = [F.pmod(F.xxhash64(seed, F.lit(k)), F.lit(254)) + 1 for k in range(4)]
    drawn = (
        F.when(kind == "email", F.concat(same_format(F.substr(entity, F.lit(1), at - 1), seed), longer, F.lit("@mail"), _digits(seed, 10).cast("string"), F.lit(".example.org")))
        .when(kind == "ip", F.concat_ws(".", *[o.cast("string") for o in octet]))
        .when(kind == "ipv6", same_format(entity, seed, 6))
        # The country of a bank account or phone number stays.
        .when(kind == "iban", F.concat(F.substring(entity, 1, 2), same_format(F.substr(entity, F.lit(3)), seed)))
        .when((kind == "phone") & entity.startswith("+"), F.concat(F.regexp_extract(entity, r"^\+\d{1,3}(?=\D)|^\+\d", 0), same_format(F.regexp_replace(entity, r"^\+\d{1,3}(?=\D)|^\+\d", ""), seed)))
        .when(kind == "name", _name(entity, gender, seed, turn))
        .otherwise(same_format(entity, seed))
    )
    return F.when(kind == "email", drawn).otherwise(F.concat(drawn, F.lit(spare), longer))


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entities`` (distinct entity, gender) as (entity, surrogate), all surrogates different.

    A draw counts if nobody drew the same before and it is not itself one of
    the entities; of several that draw the same at once, the least keeps it.
    """
    every = entities.withColumn("kind", kind_of(F.col("entity")))
    # What only looks like a bank account number stays.
    account = (F.col("kind") != "iban") | checked(F.col("entity"))
    open_ = every.where(account)
    real = entities.select(F.col("entity").alias("surrogate"))
    done = every.where(~account).select("entity", F.col("entity").alias("surrogate"))
    turn = 0
    while True:
        drawn = open_.withColumn("surrogate", draw(F.col("kind"), F.col("entity"), F.col("gender"), key, turn))
        taken = real.unionByName(done.select("surrogate"))
        first = drawn.groupBy("surrogate").agg(F.min("entity").alias("keeper")).join(taken, "surrogate", "left_anti")
        settled = drawn.join(first, "surrogate", "left").withColumn("own", F.coalesce(F.col("keeper") == F.col("entity"), F.lit(False)))
        settled = stage(settled.select("entity", "gender", "kind", "surrogate", "own"), "surrogates")
        done = done.unionByName(settled.where("own").select("entity", "surrogate"))
        open_ = settled.where("NOT own").select("entity", "gender", "kind")
        if open_.isEmpty():
            return done
        turn += 1


def replace_entities(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with every entity in ``text`` replaced; columns, rows and all other text stay.

    ``key`` is the secret that the draws depend on: equal keys give equal
    stand-ins for equal entities, also in another run over the same corpus.
    NULL and empty texts stay as they are, long ones are read whole, repeated
    rows stay equal, and an empty table stays empty.

    Texts without an entity pass straight through.  The others are stored with
    what was found, so that the patterns are looked for once; only entities and
    a digest of the text are shuffled to find the stand-ins.
    """
    columns = docs.columns
    names = [f"_c{i}" for i in range(len(columns))]
    body = names[columns.index(text)]
    rows = docs.toDF(*names)
    holds = F.coalesce(may_hold(F.col(body)) & F.col(body).rlike(ANY), F.lit(False))
    held = rows.where(holds).select("*", F.md5(body).alias("_digest"), F.regexp_extract_all(body, F.lit(MATCH), F.lit(0)).alias("_found"))
    held = stage(held, "texts-with-entities")
    found = stage(held.select("_digest", "_found").dropDuplicates(["_digest"]), "entities")
    each = found.select("_digest", F.posexplode("_found").alias("at", "_match"))
    # A title belongs to the match, so it can't get to another entity.
    each = each.select("_digest", "at", F.regexp_extract("_match", f"^{TITLED}", 0).alias("title"), F.regexp_replace("_match", f"^{TITLED}", "").alias("entity"))
    title = F.regexp_replace("title", r"\.? $", "")
    gender = F.when(title.isin(*MALE_TITLES), "m").when(title.isin(*FEMALE_TITLES), "f").otherwise("x")
    each = each.withColumn("named", F.col("entity").rlike(NAME))
    words = F.when(F.col("named"), F.split("entity", " ")).otherwise(F.array("entity"))
    each = each.select("_digest", "at", "title", "named", gender.alias("gender"), F.size(words).alias("words"), F.posexplode(words).alias("place", "entity"))
    # Only the first of two words is a given name.
    each = each.withColumn("gender", F.when((F.col("words") == 2) & (F.col("place") == 0), F.col("gender")))
    drawn = surrogates(stage(each.groupBy("entity").agg(F.min("gender").alias("gender")), "entities"), key)
    lists = each.join(drawn, "entity").groupBy("_digest").agg(F.array_sort(F.collect_list(F.struct("at", "place", "title", "surrogate", "entity", "named"))).alias("_words"))

    def with_next(word: Column, i: Column) -> Column:
        after = F.get("_words", i + 1)
        return F.struct(word["place"].alias("place"), F.concat(F.when(word["place"] == 0, word["title"]).otherwise(""), word["surrogate"], F.when(after["place"] == 1, F.concat(F.lit(" "), after["surrogate"])).otherwise("")).alias("whole"))

    whole = F.filter(F.transform("_words", with_next), lambda w: w["place"] == 0)["whole"]
    names_ = F.array_distinct(F.transform(F.filter("_words", lambda w: w["named"] & ~w["entity"].isin(*ORDINARY)), lambda w: F.struct(w["entity"], w["surrogate"])))
    lists = lists.select("_digest", whole.alias("_new"), F.map_from_entries(names_).alias("_names"))

    def without_names(part: Column) -> Column:
        replaced = F.transform(F.split(part, EDGE, -1), lambda w: F.coalesce(F.try_element_at("_names", w), w))
        return F.when(F.size("_names") > 0, F.array_join(replaced, "")).otherwise(part)

    # The parts between entities, each followed by the stand-in of its place.
    changed = held.join(lists, "_digest")
    new = bound(
        F.split(body, MATCH, -1),
        lambda parts: F.array_join(F.transform(parts, lambda p, i: F.concat(without_names(p), F.coalesce(F.get("_new", i), F.lit("")))), ""),
    )
    return rows.where(~holds).unionByName(changed.withColumn(body, new).select(*names)).toDF(*columns)


def document_surrogates(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """All documents with personal data replaced."""
    return replace_entities(documents(spark, folder, "*"), key or secret_key(spark))
