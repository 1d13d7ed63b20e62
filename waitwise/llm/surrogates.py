"""Replaces personal data by surrogates of the same kind and format.

All work is done by DataFrame functions. Entities are found by patterns and
reduced to a canonical value, so that all spellings of one phone number or
address are one entity. A keyed hash gives each entity a surrogate: digits stay
digits, letters stay letters of their script, card numbers keep a valid check
digit, network addresses stay in range. The surrogate is then written in the
format of each mention.

People are found by a title before their name. Within a document, the words of
these names then count as names without a title too, also behind another given
name or initials. A surname has one surrogate and, together with it, a given
name has one, of the gender that a title tells; initials follow the given names.
So "Mrs Anna Lee", "Mrs Lee", "A. Lee" and "Lee" stay one person.

Over all entities of the corpus a check looks for surrogates that two of them
share or that belong to a real entity; those are drawn again until there are
none. One entity therefore has one surrogate everywhere, and different entities
have different ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitwise.llm.documents import same_document, texts
from waitwise.session import materialize

WORD = r"\p{L}\p{N}"
TITLES_MALE = ("Mr", "Mister", "Sir", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Don", "Господин")
TITLES_FEMALE = ("Mrs", "Ms", "Miss", "Madam", "Lady", "Frau", "Fräulein", "Madame", "Mme", "Mademoiselle", "Mlle", "Señora", "Sra",
                 "Señorita", "Srta", "Doña", "Госпожа")
TITLES_OTHER = ("Mx", "Dr", "Doctor", "Prof", "Professor", "Doktor", "Docteur", "Professeur", "Dra", "Doctora", "Profesor", "Profesora",
                "Доктор", "Профессор")
# Repeated groups are bounded everywhere: Java's matcher goes one call deeper with each repetition.
# Titles; the French "M." needs its dot and is no part of "P.M.".
TITLES = rf"(?<![{WORD}])(?:(?:(?:{'|'.join(TITLES_MALE + TITLES_FEMALE + TITLES_OTHER)})\.?|(?<!\.)M\.)[ \u00a0]){{1,6}}"

# A word of a name has two letters or more, but not hundreds; a genitive "'s" does not belong to it.
NAME_WORD = r"(?:[dl]['’])?\p{Lu}(?=[\p{L}\p{M}'’-])[\p{L}\p{M}]{0,60}+(?:['’-](?!s(?!\p{L}))[\p{L}\p{M}]{1,60}+){0,5}+(?<=[\p{L}\p{M}]{2})(?!\p{L})"
BEFORE_NAME = (r"(?:\p{Lu}\.[ \u00a0-]?|\p{Lu} (?=\p{Lu})){0,6}"
               r"(?:(?:von|van|vom|zu|zur|der|den|de|del|della|di|da|do|dos|du|la|las|le|los|ten|ter|bin|ibn|al|el)[ -]){0,4}")
# Words with a capital that may stand beside a name but are no part of it.
NO_NAMES = """
    A An The And But Or If When While As Then So Because After Before Since Until Although Today Yesterday Tomorrow For With Without To By
    From In On At Of That This These Those Did Does Do Is Was Are Were Has Had Have Will Would Can Could Should May Might Must He She It They
    We You His Her Their What Why How Where Who Not No Yes Dear Here There Now Later However President Minister Judge Captain
    Monday Tuesday Wednesday Thursday Friday Saturday Sunday January February March April June July August September October November December
    Der Die Das Den Dem Des Ein Eine Und Aber Oder Als Wenn Dann Doch Auch Da Weil Für Mit Ohne Von Bei Nach Vor Seit Hat Hatte Ist War Wird Kann
    Sie Ihnen Ihr Ihre Ihrem Ihren Ihrer Ihres Er Es Wir Heute Gestern Morgen Nun Hier Dort Wie Wo Warum Liebe Lieber
    Le La Les Un Une Et Mais Ou Quand Alors Pour Avec Sans De Du Selon Après Avant Il Elle Ils Elles Nous Vous Hier Demain Ce Cette Chez
    El Los Las Una Y Pero Cuando Entonces Para Con Sin Según Después Antes Hoy Ayer Ella Ellos Este Esta
    И Но А Или Когда Потом Если Как Что Для С Без От По Он Она Они Мы Вы Это Сегодня Вчера Завтра""".split()
NO_NAME = rf"(?!(?:{'|'.join(sorted(set(NO_NAMES)))})(?![\p{{L}}'’-]))"
NAME = rf"{BEFORE_NAME}{NAME_WORD}(?: {BEFORE_NAME}{NO_NAME}{NAME_WORD}){{0,2}}"

NO_DATE = r"(?!\d{1,2}[ ./-]\d{1,2}[ ./-](?:19|20)\d\d(?!\d))"
PHONES = (
    # North American, with or without the country code.
    r"(?:(?:\+|00)?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
    # With a country code; a trunk zero may follow in brackets.
    r"(?:\+|00(?=[1-9]))\d{1,3}[ .-]?(?:\(0\)[ .-]?)?(?:\(\d{1,4}\)|\d{1,4})(?:[ ./-]?\d{2,4}){2,4}",
    # With a trunk zero: nine to twelve digits, in groups or (the first not followed by another zero) without.
    NO_DATE + r"(?=\(?0(?:\)?[ ./-]?\d){8,11}(?!\d))(?:\(0\d{1,4}\) ?|0\d{1,4}[ ./-])\d{2,8}(?:[ .-]\d{2,4}){0,4}",
    r"0[1-9]\d{8,9}",
    # Russian with the trunk eight; Spanish without any prefix, unlike round numbers.
    r"8[ -]?(?:\(\d{3}\)|\d{3})[ -]\d{3}[ -]\d{2}[ -]\d{2}",
    r"[6-9]\d(?:\d(?:[ .-]\d{2}){3}|[ .-]\d{3}(?:[ .-]\d{2}){2}|\d[ -]\d{3}[ -](?!000)\d{3})",
)

# Kinds of entities and their patterns, in the order in which they are tried.
PATTERNS = {
    "email": rf"(?<![{WORD}._%+-])[{WORD}._%+-]{{1,64}}+@[{WORD}-]{{1,63}}(?:\.[{WORD}-]{{1,63}}){{0,125}}\.\p{{L}}{{2,}}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "phone": rf"(?=[+(\d])(?<![{WORD}+]|\d[.,-])(?:{'|'.join(PHONES)})(?!\d)",
    "card": r"(?<![\d+])\d(?:[ -]?\d){12,18}(?!\d)",
    "name": TITLES + NAME,
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# Names without a title, made of the words put in for %s.
KNOWN_NAMES = (rf"|(?<![{WORD}])(?:{NO_NAME}\p{{Lu}}\p{{Ll}}+ )?{BEFORE_NAME}(?:%s)(?![{WORD}])"
               rf"(?: {BEFORE_NAME}(?:%s)(?![{WORD}])){{0,4}}")

LATIN = "abcdefghijklmnopqrstuvwxyz"
CYRILLIC = "абвгдежзиклмнопрстуфхцчшэюя"
# A name for each initial, so that a given name and its initial get surrogates that fit.
INITIALS = {"latin": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "cyrillic": "АБВГДЕЖЗИКЛМНОПРСТУФХЭЮЯ"}
ACCENTED, PLAIN = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÖØÙÚÛÜŠŽŁЁЙЦЧШЩ", "AAAAAACEEEEIIIINOOOOOUUUUSZLЕИТХСС"
GIVEN_NAMES = {
    ("latin", "male"): """adam bruno carl daniel emil felix georg hugo ivan jonas karim leon marco noah oscar paul quentin robert simon
        thomas ulrich victor walter xavier yusuf zeno""".split(),
    ("latin", "female"): """alice bella clara diana elena flora greta hanna irene julia karla laura marta nora olga paula quiana rosa sofia
        tina ursula vera wanda xenia yvonne zoe""".split(),
    ("cyrillic", "male"): """антон борис виктор глеб денис егор ждан захар игорь кирилл лев максим никита олег павел роман степан тимофей
        устин фома харитон эдуард юрий яков""".split(),
    ("cyrillic", "female"): """алла белла вера галина дарья елена жанна зоя ирина ксения лидия мария нина ольга полина раиса софия тамара
        ульяна фаина христина эмма юлия яна""".split(),
}
SYLLABLES = {"latin": ("bdfglmnprstv", "aeiou"), "cyrillic": ("бвгдклмнпрст", "аеиоу")}

# After this many draws the value no longer keeps its length, so even a crowded format runs out of collisions.
STRICT_DRAWS = 4


def _kind(mention: Column) -> Column:
    digits = F.regexp_replace(mention, r"\D", "")
    return (F.when(mention.contains("@"), "email").when(mention.rlike(r"^\p{L}"), "name")
            .when(mention.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "ip").when(mention.rlike(r"^([+(]|00)"), "phone")
            .when(F.length(digits) >= 13, "card").otherwise("phone"))


def _canonical(kind: Column, mention: Column) -> Column:
    digits = F.regexp_replace(mention, r"\D", "")
    return F.when(kind.isin("phone", "card"), digits).otherwise(F.lower(mention))


def _draw(key: str, kind: Column, value: Column, attempt: Column) -> Column:
    """Hexadecimal digits that only the key's holder can compute."""
    seed = F.concat_ws("\x1f", F.lit(key), kind, value, attempt.cast("string"))
    return F.concat(F.sha2(seed, 256), F.sha2(F.concat(F.lit(key), F.sha2(seed, 256)), 256))


def _number(draw: Column, i: Column | int, below: Column | int) -> Column:
    """The i-th random number of a draw."""
    at = F.pmod((F.lit(i) if isinstance(i, int) else i) * 4, F.lit(124)) + 1
    return F.pmod(F.conv(F.substring(draw, at, F.lit(4)), 16, 10).cast("int"), F.lit(below) if isinstance(below, int) else below)


def _letter(alphabet: str, n: Column) -> Column:
    return F.substring(F.lit(alphabet), n + 1, F.lit(1))


def _like(draw: Column, text: Column) -> Column:
    """``text`` with every letter and digit drawn anew, letters in their own script."""
    def one(char: Column, i: Column) -> Column:
        return (F.when(char.rlike(r"\d"), _number(draw, i, 10).cast("string"))
                .when(char.rlike(r"\p{IsCyrillic}"), _letter(CYRILLIC, _number(draw, i, len(CYRILLIC))))
                .when(char.rlike(r"\p{L}"), _letter(LATIN, _number(draw, i, len(LATIN)))).otherwise(char))
    return F.array_join(F.transform(F.split(text, ""), one), "")


def _check_digit(digits: Column) -> Column:
    """The digit that makes ``digits`` a valid card number when put behind it."""
    doubled = F.transform(F.reverse(F.split(digits, "")), lambda d, i: F.when(
        i % 2 == 0, F.when(d.cast("int") > 4, d.cast("int") * 2 - 9).otherwise(d.cast("int") * 2)).otherwise(d.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))
    return F.pmod(10 - total % 10, F.lit(10)).cast("string")


def _initials(key: str, surname: Column, text: Column) -> Column:
    """``text`` with other capital letters: of people with one surname, those with different initials keep different ones."""
    shift = _number(_draw(key, F.lit("initials"), surname, F.lit(0)), 0, min(map(len, INITIALS.values())) - 1) + 1
    turned = [F.concat(F.substring(F.lit(a), shift + 1, F.lit(len(a))), F.substring(F.lit(a), F.lit(1), shift)) for a in INITIALS.values()]
    plain = F.translate(text, ACCENTED, PLAIN)
    return F.call_function("translate", plain, F.lit("".join(INITIALS.values())), F.concat(*turned))


def _invented(draw: Column, script: str, syllables: int) -> Column:
    parts = [_letter(x, _number(draw, i, len(x))) for i, x in enumerate(SYLLABLES[script] * syllables, start=1)]
    return F.concat(*parts)


def _surname(draw: Column, value: Column, loose: Column) -> Column:
    def in_script(script: str) -> Column:
        consonants = SYLLABLES[script][0]
        return F.concat(_invented(draw, script, 3), F.when(loose, _invented(F.reverse(draw), script, 3)).otherwise(""),
                        _letter(consonants, _number(draw, 7, len(consonants))))
    return F.when(value.rlike(r"^\p{IsCyrillic}"), in_script("cyrillic")).otherwise(in_script("latin"))


def _given_name(key: str, draw: Column, value: Column, female: Column, attempt: Column) -> Column:
    """A given name for ``value`` (given name and surname), before the surname; from the second draw on an invented one."""
    surname = F.substring_index(value, " ", -1)
    initial = _initials(key, surname, F.upper(F.substring(value, 1, 1)))
    female = F.coalesce(female, _number(draw, 0, 2) == 1)

    def in_script(script: str) -> Column:
        letters = INITIALS[script]
        at = F.call_function("locate", initial, F.lit(letters))
        at = F.when(at > 0, at).otherwise(_number(draw, 1, len(letters)) + 1)
        listed = lambda gender: F.element_at(F.array(*map(F.lit, GIVEN_NAMES[script, gender])), at)
        invented = F.concat(F.lower(F.substring(F.lit(letters), at, F.lit(1))), F.substring(_invented(draw, script, 3), 2, 5),
                            F.when(attempt >= STRICT_DRAWS, _invented(F.reverse(draw), script, 3)).otherwise(""))
        return F.when(attempt > 0, invented).when(female, listed("female")).otherwise(listed("male"))
    given = F.when(value.rlike(r"^\p{IsCyrillic}"), in_script("cyrillic")).otherwise(in_script("latin"))
    return F.concat_ws(" ", given, surname)


def _surrogate(key: str, kind: Column, value: Column, female: Column, attempt: Column) -> Column:
    draw = _draw(key, kind, value, attempt)
    loose = attempt >= STRICT_DRAWS
    octet = lambda o, i: (F.when(loose, _number(draw, i, 256)).when(F.length(o) == 3, 100 + _number(draw, i, 156))
                          .when(F.length(o) == 2, 10 + _number(draw, i, 90)).otherwise(_number(draw, i, 10))).cast("string")
    # The domain is a reserved one, so no surrogate reaches a real mailbox.
    domain = F.element_at(F.array(*map(F.lit, ["example.com", "example.net", "example.org"])), _number(draw, 30, 3) + 1)
    local = F.concat(_like(draw, F.split(value, "@")[0]), F.when(loose, F.substring(draw, 64, 8)).otherwise(""))
    body = F.concat(F.substring(value, 1, 1), _like(draw, F.expr("substring(value, 2, length(value) - 2)")))
    return (F.when(kind == "email", F.concat(local, F.lit("@"), domain))
            .when(kind == "ip", F.array_join(F.transform(F.split(value, r"\."), octet), "."))
            .when(kind == "card", F.concat(body, _check_digit(body)))
            .when(kind == "surname", _surname(draw, value, loose))
            .when(kind == "given name", _given_name(key, draw, value, female, attempt))
            .otherwise(F.concat(F.substring(value, 1, 1), _like(draw, F.expr("substring(value, 2)")))))


def _formatted(kind: Column, mention: Column, surrogate: Column) -> Column:
    """``surrogate`` written with the signs and spaces of ``mention``."""
    place = lambda i: F.length(F.regexp_replace(F.substring(mention, F.lit(1), i + 1), r"\D", ""))
    digits = F.array_join(F.transform(F.split(mention, ""), lambda c, i: F.when(
        c.rlike(r"\d"), F.substring(surrogate, place(i), F.lit(1))).otherwise(c)), "")
    name = F.initcap(F.substring_index(surrogate, " ", 1))
    return (F.when(kind.isin("phone", "card"), digits)
            .when(kind.isin("surname", "given name"), F.when(mention == F.upper(mention), F.upper(name)).otherwise(name))
            .when((kind == "email") & (mention == F.upper(mention)), F.upper(surrogate)).otherwise(surrogate))


def _name_words(name: Column) -> Column:
    """The words of a name without titles, initials and particles."""
    return F.regexp_extract_all(F.regexp_replace(name, rf"^{TITLES}", ""), F.lit(NAME_WORD), F.lit(0))


def _female(name: Column) -> Column:
    """Whether the titles of a name are a woman's; null if they don't tell or there are none."""
    titled = lambda titles: F.regexp_extract(name, rf"^{TITLES}", 0).rlike(rf"(?<!\p{{L}})(?:{titles})(?!\p{{L}})")
    return F.when(titled("|".join(TITLES_FEMALE)), True).when(titled("|".join((*TITLES_MALE, r"M\."))), False)


def _people(mentions: Column) -> Column:
    """Words, surname and gender of every name with a title."""
    def person(name: Column) -> Column:
        words = _name_words(name)
        return F.struct(words.alias("words"), F.lower(F.element_at(words, -1)).alias("surname"), _female(name).alias("female"))
    return F.array_distinct(F.transform(F.filter(mentions, lambda m: m.rlike(rf"^{TITLES}")), person))


def _pattern(known: Column) -> Column:
    """Pattern of all mentions in a text with the ``known`` words of names (null for none)."""
    return F.when(known.isNull(), F.lit(ANY)).otherwise(F.concat(F.lit(ANY), F.replace(F.lit(KNOWN_NAMES), F.lit("%s"), known)))


def _parts(key: str, mention: Column, people: Column) -> Column:
    """What is replaced in a mention: the whole of it or, in a name, each word, with the text before it (``lead``)."""
    kind = _kind(mention)
    whole = F.struct(F.lit("").alias("lead"), mention.alias("word"), kind.alias("kind"), _canonical(kind, mention).alias("value"),
                     F.struct(F.lit(False).alias("sure"), F.lit(None).cast("boolean").alias("female")).alias("gender"))
    title = F.regexp_extract(mention, rf"^{TITLES}", 0)
    last = F.lower(F.element_at(_name_words(mention), -1))
    is_surname = lambda word: F.exists(people, lambda p: p["surname"] == word)

    def part(token: Column, i: Column) -> Column:
        word = F.regexp_extract(token, rf"{NAME_WORD}$", 0)
        low = F.lower(word)
        # A given name alone is that of the first person who has it.
        bearer = F.get(F.filter(people, lambda p: F.exists(p["words"], lambda w: F.lower(w) == low)), F.lit(0))["surname"]
        surname = F.when(is_surname(last), last).otherwise(F.coalesce(bearer, last))
        lead = _initials(key, surname, F.substring(token, F.lit(1), F.length(token) - F.length(word)))
        namesake = F.get(F.filter(people, lambda p: (p["surname"] == surname) & p["female"].isNotNull()), F.lit(0))["female"]
        own = _female(mention)
        return F.struct(F.concat(F.when(i == 0, title).otherwise(""), lead).alias("lead"), word.alias("word"),
                        F.when(is_surname(low), "surname").otherwise("given name").alias("kind"),
                        F.when(is_surname(low), low).otherwise(F.concat_ws(" ", low, surname)).alias("value"),
                        F.struct(own.isNotNull().alias("sure"), F.coalesce(own, namesake).alias("female")).alias("gender"))
    tokens = F.regexp_extract_all(F.regexp_replace(mention, rf"^{TITLES}", ""), F.lit(rf".*?{NAME_WORD}"), F.lit(0))
    return F.when(kind == "name", F.transform(tokens, part)).otherwise(F.array(whole))


def entity_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct ``kind`` and ``value``, unlike all others and all values.

    ``gender`` (``sure``, ``female``) of a given name is that of its surest mention.
    """
    value, kind = F.col("value"), F.col("kind")
    drawn = (entities.groupBy("kind", "value").agg(F.max("gender")["female"].alias("female"))
             .withColumn("attempt", F.lit(0)))
    while True:
        drawn = materialize(drawn.withColumn("surrogate", _surrogate(key, kind, value, F.col("female"), F.col("attempt"))))
        keepers = drawn.groupBy("kind", "surrogate").agg(F.count("*").alias("n"), F.min(F.struct("attempt", "value")).alias("keeper"))
        real = drawn.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        clash = (drawn.join(keepers.where("n > 1"), ["kind", "surrogate"], "left").join(real, ["kind", "surrogate"], "left")
                 .select("kind", "value", "female", "attempt", "surrogate",
                         (F.col("real").isNotNull() | (F.col("keeper.value") != value)).alias("clash")))
        if clash.where("clash").isEmpty():
            return drawn.drop("female", "attempt")
        drawn = clash.select("kind", "value", "female", (F.col("attempt") + F.coalesce("clash", F.lit(False)).cast("int")).alias("attempt"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Every text with its personal data replaced: doc_id, text, n_entities.

    Finds e-mail and network addresses, phone and card numbers, names after a
    title, and further mentions of these people in the same text. The same
    ``key`` gives the same surrogates for the same entities. A null text becomes
    an empty one.
    """
    docs = texts(docs)
    words = F.array_distinct(F.flatten(F.col("people")["words"]))
    # Longer words come before their own beginnings.
    known = F.array_join(F.sort_array(F.array_union(words, F.transform(words, F.upper)), asc=False), "|")
    found = (docs.select("doc_id", "text_tag", "text", F.regexp_extract_all("text", F.lit(ANY), F.lit(0)).alias("mentions"))
             .where(F.size("mentions") > 0).withColumn("people", _people(F.col("mentions")))
             .withColumn("known", F.when(F.size("people") > 0, known))
             .select("doc_id", "text_tag", "people", "known", F.when(F.col("known").isNull(), F.col("mentions")).otherwise(
                 F.regexp_extract_all("text", _pattern(F.col("known")), F.lit(0))).alias("mentions"))
             .dropDuplicates(["doc_id", "text_tag"]))
    mentions = materialize(
        found.select("doc_id", "text_tag", "people", "known", F.posexplode("mentions").alias("place", "mention"))
        .select("doc_id", "text_tag", "place", F.when(F.col("place") == 0, F.col("known")).alias("known"),
                F.posexplode(_parts(key, F.col("mention"), F.col("people"))).alias("part", "of"))
        .select("doc_id", "text_tag", "place", "part", "known", "of.*"))
    new = F.concat("lead", _formatted(F.col("kind"), F.col("word"), F.col("surrogate")))
    replaced = (mentions.join(entity_surrogates(mentions, key), ["kind", "value"])
                .select("doc_id", "text_tag", "known", F.struct("place", "part", new.alias("new")).alias("new"))
                .groupBy("doc_id", "text_tag").agg(F.sort_array(F.collect_list("new")).alias("new"), F.max("known").alias("known")))
    joined = (docs.join(replaced, same_document(docs, replaced), "left")
              .select(docs["doc_id"], "text", "new", F.when(F.col("new").isNotNull(), F.split("text", _pattern(F.col("known")), -1)).alias("between")))
    # The text before a mention comes with the first part of it.
    before = lambda x: F.when(x["part"] == 0, F.get(F.col("between"), x["place"])).otherwise("")
    woven = F.concat(F.array_join(F.transform("new", lambda x: F.concat(before(x), x["new"])), ""), F.element_at("between", -1))
    n_entities = F.coalesce(F.size("between") - 1, F.lit(0)).cast("long")
    return joined.select("doc_id", F.when(F.col("new").isNull(), F.col("text")).otherwise(woven).alias("text"),
                         F.when(F.col("new").isNull(), 0).otherwise(n_entities).cast("long").alias("n_entities"))
