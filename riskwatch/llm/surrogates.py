"""Replace personal data by surrogates that read like the real thing.

Found are e-mail and IPv4 addresses, phone, card, account and social security
numbers, passwords and keys, and names after a form of address, whose words
are then replaced wherever the same text has them. Each value
gets one surrogate in the whole corpus, drawn from a secret key, so that
mentions of one person or account still belong together. Surrogates keep the
format (signs, digits, letter case, country code) and, for names, the gender
and the script.

No surrogate is used twice, and none is a value that the corpus really has:
candidates are checked against both, and those that clash are drawn again.

Texts without personal data stay as they are, null and empty ones too. All of
this is column expressions and joins. Only texts that have personal data are
moved, and those with equal values share one lookup.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwatch.session import read_back, run_dir

#: Forms of address in English, German, French, Spanish, Russian and Greek.
ADDRESSES = {"m": ["Mr", "Herrn?", "Monsieur", "M", "Señor", "Sr", "Don", "Господин", "Г-н", "Κύριος", "Κος"],
             "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Mlle", "Señora", "Sra", "Doña", "Госпожа", "Г-жа", "Κυρία", "Κα"]}
#: Syllables and endings that names are made of, by script; endings by gender, and for surnames.
SCRIPTS = {
    "Latin": ("ba be da de do fa fe ga ja ka la le li lo lu ma me mi mo na ne ni no pa ra re ri ro sa se ta te ti to va vi",
              {"m": "rdo lf n rt nd us", "f": "ra lia na tte nda sa", "s": "rson ller rez rd nt mann"}),
    "Cyrillic": ("ба бо ва ве га да де до жа за ка ки ко ла ли ло ма ми мо на ни но па по ра ри ро са се та ти то",
                 {"m": "слав мир н й р м", "f": "на ля ра са нья я", "s": "нко ко дзе чук ян ных"}),
    "Greek": ("βα γα δα δε ζα κα κι κο λα λε λι μα με μι να νε νι πα πε ρα ρι ρο σα σε στα τα τε τι φα φι",
              {"m": "νος ρης λης κος ς των", "f": "νη ρα λια να σα νθη", "s": "κης δης πουλος ρας νος της"})}

#: One word of a name, also O'Brien, McDonald, Smith-Jones and SMITH; before it, initials and particles may stand.
WORD = r"(?<![\p{L}\p{N}])(?:\p{L}['’])?\p{Lu}\p{L}++(?:['’-]\p{Lu}\p{L}*+)*+"
NAME = (r"(?:(?:\p{Lu}\.[ -]?|\p{Lu} |(?:von|vom|van|der|den|dem|de|del|della|di|da|do|dos|das|du|des|la|las|los|le|zu|zum|zur|ten|ter|bin|ibn|al|el|af|av|y) ))*+"
        + WORD)
#: Cuts a text into words as in names and what stands between them.
PIECES = rf"{WORD}|(?s:.)(?:(?!\p{{L}}['’]\p{{Lu}})[^\p{{Lu}}])*+"
CAPITAL_LETTERS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ")
NUMBERS = [
    r"\d{1,3}+\.\d{1,3}+\.\d{1,3}+\.\d{1,3}+(?!\.?\d)",
    r"\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}+(?!\d)",
    r"\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)",
    r"\d{3}-\d{2}-\d{4}(?![\d-])",
    r"\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}+(?!\d)"]
CAPITALS = [
    r"AKIA[0-9A-Z]{16}(?![\p{L}\p{N}])",
    r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    *(rf"(?:{'|'.join(forms)})\.? {NAME}(?: {NAME}){{0,2}}+" for forms in ADDRESSES.values())]
OTHERS = [
    r"(?<![._%+-])[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]{1,63}+(?:\.[\p{L}\p{N}-]{2,63}+){1,6}",
    r"""(?<=[=:"' ])(?<=[=:"']|[=:] )(?<=(?i:passwor[dt]|passwd|secret|token|api[_-]?key) {0,2}[=:] {0,2}["']?)[\w/+-]{8,128}+"""]
#: Everything begins where no letter or digit stands before; the first character tells which forms can follow.
FOUND = (rf"(?<![\p{{L}}\p{{N}}])(?:(?=[\d+(])(?:{'|'.join(NUMBERS)})|(?=\p{{Lu}})(?:{'|'.join(CAPITALS)})"
         rf"|(?=[\p{{L}}\p{{N}}_%+/-])(?:{'|'.join(OTHERS)}))")
MOST_DRAWS = 100


def _names(found: str) -> Column:
    """The words of a name with their role (given name by gender, or surname), or null for other values."""
    words = F.regexp_extract_all(F.regexp_replace(found, r"^\p{L}[\p{L}-]*\.? ", ""), F.lit(WORD), 0)
    role = F.lit(None)
    for gender, forms in ADDRESSES.items():
        role = F.when(F.col(found).rlike(rf"^(?:{'|'.join(forms)})\.? \p{{L}}"), gender).otherwise(role)
    return F.when(role.isNotNull(), F.transform(words, lambda word, i: F.struct(
        F.initcap(word).alias("value"), F.when(i == F.size(words) - 1, "s").otherwise(role).alias("role"))))


def _other_initial(letter: Column, key: str) -> Column:
    """Another capital letter of the same alphabet, the same one for each letter in the whole corpus."""
    drawn = int(sha256(key.encode()).hexdigest(), 16)
    moved = (letters[(n := drawn % (len(letters) - 1) + 1):] + letters[:n] for letters in CAPITAL_LETTERS)
    return F.translate(letter, "".join(CAPITAL_LETTERS), "".join(moved))


def _number(digest: Column, i: Column | int, below: int | Column) -> Column:
    """A number below ``below`` from four hex digits of a digest."""
    at = (F.lit(i) % 60 + 1).cast("int")
    return F.conv(F.substring(digest, at, F.lit(4)), 16, 10).cast("int") % below


def _same_format(value: Column, digest: Column) -> Column:
    """Other digits for digits and letters for letters; a country code, a key's mark and a top-level domain stay."""
    kept = F.regexp_extract(value, r"^(?:\+\d{1,3}(?=\D)|AKIA|[A-Z]{2}(?=\d{2}))", 0)
    last = F.when(value.contains("@"), F.regexp_extract(value, r"\.[^.@]+$", 0)).otherwise("")
    hexadecimal = value.rlike("^[0-9a-f]+$")

    def other(character: Column, i: Column) -> Column:
        drawn = _number(digest, i * 3, 23_400)  # a multiple of 9, 10 and 26
        letter = F.when(hexadecimal, drawn % 6).otherwise(drawn % 26)
        return (F.when(character == "0", (drawn % 10).cast("string"))
                .when(character.between("1", "9"), (drawn % 9 + 1).cast("string"))
                .when(character.rlike(r"\p{Lu}"), F.chr(letter + 65))
                .when(character.rlike(r"\p{L}"), F.chr(letter + 97)).otherwise(character))

    middle = F.substring(value, F.length(kept) + 1, F.length(value) - F.length(kept) - F.length(last))
    return F.concat(kept, F.array_join(F.transform(F.split(middle, ""), other), ""), last)


def _name(value: Column, role: Column, digest: Column, draw: int) -> Column:
    """A name in the value's script; each new draw takes one more syllable."""
    name = F.lit(None)
    for script, (syllables, endings) in SCRIPTS.items():
        parts = F.split(F.lit(syllables), " ")
        begin = F.concat(*(F.element_at(parts, _number(digest, 5 * i, len(syllables.split())) + 1) for i in range(2 + min(draw, 9))))
        end = F.lit("")
        for kind, forms in endings.items():
            end = F.when(role == kind, F.element_at(F.split(F.lit(forms), " "), _number(digest, 57, len(forms.split())) + 1)).otherwise(end)
        name = F.when(value.rlike(rf"^\p{{Is{script}}}"), F.initcap(F.concat(begin, end))).otherwise(name)
    return name


def draw_surrogate(value: Column, role: Column, key: str, draw: int) -> Column:
    """The candidate of one draw for a value; ``role`` is null except for parts of names."""
    digest = F.sha2(F.concat_ws("\n", F.lit(key), F.lit(str(draw)), value), 256)
    address = F.array_join(F.transform(F.array(*map(F.lit, range(4))), lambda i: _number(digest, i * 9, 254) + 1), ".")
    return (F.when(role.isNotNull(), F.coalesce(_name(value, role, digest, draw), _same_format(value, digest)))
            .when(value.rlike(r"^\d+\.\d+\.\d+\.\d+$"), address).otherwise(_same_format(value, digest)))


def surrogates(values: DataFrame, key: str) -> DataFrame:
    """(value, surrogate) for distinct values (value, role): no surrogate twice, and none that is a value itself."""
    folder = run_dir(values.sparkSession, "surrogates")
    values.write.parquet(f"{folder}/values")
    values = read_back(values.sparkSession, f"{folder}/values", values)
    real, waiting, done = values.select(F.col("value").alias("surrogate")), values, None
    for draw in range(MOST_DRAWS):
        drawn = waiting.withColumn("surrogate", draw_surrogate(F.col("value"), F.col("role"), key, draw))
        taken = real if done is None else real.union(done.select("surrogate"))
        new = drawn.groupBy("surrogate").agg(F.min("value").alias("value")).join(taken, "surrogate", "left_anti")
        new = new.select("value", "surrogate")
        new.write.parquet(f"{folder}/{draw}")
        new = read_back(values.sparkSession, f"{folder}/{draw}", new)
        done = new if done is None else done.union(new)
        waiting = waiting.join(new, "value", "left_anti")
        if waiting.isEmpty():
            return done
    raise RuntimeError(f"no free surrogates after {MOST_DRAWS} draws")


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with surrogates in ``text``; all rows and other columns stay."""
    packed = documents.select(F.struct("*").alias("row"))
    found = F.regexp_extract_all("row.text", F.lit(FOUND), 0)
    clean = packed.where(~F.coalesce(F.col("row.text").rlike(FOUND), F.lit(False))).select("row.*")
    private = packed.where(F.col("row.text").rlike(FOUND)).select("row", found.alias("found"))
    private = private.withColumn("values", F.sha2(F.array_join("found", "\n"), 256))

    each = private.select("values", "found").dropDuplicates(["values"]).select("values", F.explode("found").alias("found"))
    other = F.array(F.struct(F.col("found").alias("value"), F.lit(None).cast("string").alias("role")))
    each = each.select("values", F.inline(F.coalesce(_names("found"), other)))
    # a word that is a given name anywhere is one everywhere
    drawn = surrogates(each.groupBy("value").agg(F.min("role").alias("role")), key)
    lookup = each.select("values", "value").join(drawn, "value").groupBy("values").agg(
        F.map_from_entries(F.collect_set(F.struct("value", "surrogate"))).alias("surrogates"))

    def named(piece: Column) -> Column:
        new = F.col("surrogates")[F.initcap(piece)]
        return F.coalesce(F.when(piece == F.upper(piece), F.upper(new)).otherwise(new), piece)

    def bare(text: Column) -> Column:
        return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(PIECES), 0), named), "")

    def surrogate(value: Column) -> Column:
        def part(piece: Column, i: Column) -> Column:
            initial = (i > 0) & piece.rlike(r"^\p{Lu}(?![\p{L}'’])")
            return F.when(initial, F.concat(_other_initial(F.substring(piece, 1, 1), key), F.substring(piece, 2, 99))).when(i > 0, named(piece)).otherwise(piece)

        return F.coalesce(F.col("surrogates")[value], F.array_join(F.transform(F.regexp_extract_all(value, F.lit(PIECES), 0), part), ""))

    between = F.transform(F.split("row.text", FOUND, -1), bare)
    text = F.array_join(F.zip_with(between, F.transform("found", surrogate), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = private.join(lookup, "values").select(
        *(text.alias(name) if name == "text" else F.col("row")[name].alias(name) for name in documents.columns))
    return clean.union(changed)
