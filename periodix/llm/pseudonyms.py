"""Format-preserving pseudonyms for personal data in text.

Card numbers, phone numbers, social security numbers, IPv4 addresses and dates
are checked, turned into a whole number, permuted by a keyed Feistel network on
exactly the set of valid values, and written back in the format they had. The
name part of e-mail addresses and machine keys (access keys, long hexadecimal
secrets) are permuted character by character, each within its own alphabet.
Every permutation depends on nothing but the value and the key, so equal values
get equal pseudonyms in all documents, and different values stay different.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What is looked for, in order of precedence.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "access_key": r"(?<!\w)A[KS]IA[0-9A-Z]{16}(?!\w)",
    "hex_secret": r"(?<!\w)(?=[a-f]*+[0-9])[0-9a-f]{18,}+(?!\w)(?<![0-9]{18})",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w.]*\d)",
    "date": r"(?<![\w-])\d{4}-\d{2}-\d{2}(?![\w-]*\d)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]*\d)",
    "phone": r"(?<![\w(])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
CARD = r"\d(?:[ -]?\d){12,18}"
#: Groups of digits in which cards, and numbers next to them, may lie.
DIGIT_RUN = r"(?<![\w-])\d(?:[ -]?\d){12,}+"
#: Cards in their usual groupings, which may start at any group of a run.
GROUPED_CARDS = [
    r"(?<!\d)(?=((?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\d)))",
    r"(?<!\d)(?=(\d{4}(?:[ -]\d{4}){3}[ -]\d{3}(?!\d)))",
]
#: Cards in other groupings, longest first. They start with what the others leave of a run, or tables of
#: numbers would be full of them.
OTHER_CARDS = [rf"(?m)^[ -]?(?=(\d(?:[ -]?\d){{{n - 1}}}(?!\d)))" for n in range(19, 12, -1)]
#: Days of the 400-year cycle of the calendar that starts here.
FIRST_DAY, DAYS = "1800-01-01", 146097
ROUNDS = 8
LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _text(value: str) -> str:
    """``value`` as an SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def permuted(number: str, high: int, low: int, key: str) -> str:
    """SQL of a keyed permutation of the whole numbers 0 to ``high * low - 1``.

    The number is split into (n div low, n mod low). Each round adds a keyed
    hash of one part to the other, modulo that part's size, so that no value
    ever leaves the range.
    """
    noise = f"cast(conv(substr(sha2(concat_ws('|', {_text(key)}, k, s.r), 256), 1, 15), 16, 10) as bigint)"
    return (
        f"aggregate(sequence(1, {ROUNDS}), "
        f"named_struct('l', ({number}) div {low}L, 'r', ({number}) % {low}L, 'm', {high}L, 'n', {low}L), "
        f"(s, k) -> named_struct('l', s.r, 'r', (s.l + {noise}) % s.m, 'm', s.n, 'n', s.m), "
        f"s -> s.l * {low}L + s.r)"
    )


def permuted_text(value: str, alphabets: list[str], key: str) -> str:
    """SQL of a keyed permutation of strings that keeps length and the alphabet of every character.

    The halves of the string take turns: each character of one moves along its
    alphabet by a keyed hash of the other half.
    """
    step = "cast(conv(substr(sha2(concat_ws('|', {key}, k, s.r), 256), 2 * (i % 30) + 1, 4), 16, 10) as int)".format(
        key=_text(key)
    )
    moved = "c"
    for a in alphabets:
        at = f"instr({_text(a)}, c)"
        moved = f"if({at} > 0, substr({_text(a)}, ({at} - 1 + {step}) % {len(a)} + 1, 1), {moved})"
    half = f"length({value}) div 2"
    return (
        f"aggregate(sequence(1, {ROUNDS}), "
        f"named_struct('l', substr({value}, 1, {half}), 'r', substr({value}, {half} + 1)), "
        f"(s, k) -> named_struct('l', s.r, 'r', array_join(transform(filter(split(s.l, ''), c -> c != ''), (c, i) -> {moved}), '')), "
        f"s -> concat(s.l, s.r))"
    )


def _digits(value: str) -> str:
    """SQL of the digits of ``value``."""
    return f"regexp_replace({value}, '[^0-9]', '')"


def _luhn_sum(digits: str, doubled: int) -> str:
    """SQL of the Luhn sum; ``doubled`` is 1 if the last digit is doubled, else 0."""
    d = f"cast(substr({digits}, length({digits}) - i, 1) as int)"
    return (
        f"aggregate(transform(sequence(0, length({digits}) - 1), i -> "
        f"if(i % 2 = {1 - doubled}, {d} * 2 - if({d} > 4, 9, 0), {d})), 0, (a, b) -> a + b)"
    )


def _in_format(match: str, digits: str) -> str:
    """SQL that puts ``digits`` one by one in the places of the digits of ``match``."""
    return (
        f"aggregate(filter(split({match}, ''), c -> c != ''), named_struct('t', '', 'n', 1), "
        f"(s, c) -> if(c between '0' and '9', named_struct('t', concat(s.t, substr({digits}, s.n, 1)), 'n', s.n + 1), "
        f"named_struct('t', concat(s.t, c), 'n', s.n)), s -> s.t)"
    )


def pseudonym(m: str, key: str) -> str:
    """SQL that gives the pseudonym of a match ``m``, or ``m`` itself where it isn't valid."""
    digits = _digits(m)
    part = lambda at, n: f"cast(substr({digits}, {at}, {n}) as bigint)"
    is_a = lambda kind: f"{m} rlike {_text('^(?:' + (PATTERNS | {'card': CARD})[kind] + ')$')}"

    def pad(number: str, n: int | str) -> str:
        return f"lpad(cast({number} as string), {n}, '0')"

    octets = f"transform(split({m}, '[.]'), x -> cast(x as bigint))"
    address = permuted(f"aggregate({octets}, 0L, (a, x) -> a * 256 + x)", 1 << 16, 1 << 16, key + "/ip")
    ip = f"array_join(transform(array(16777216L, 65536L, 256L, 1L), d -> ({address}) div d % 256), '.')"

    day = f"datediff(try_to_date({m}, 'yyyy-MM-dd'), date'{FIRST_DAY}')"
    date = f"cast(date_add(date'{FIRST_DAY}', cast({permuted(f'cast({day} as bigint)', 189, 773, key + '/date')} as int)) as string)"

    # Areas 001-899 without 666, groups 01-99, serials 0001-9999.
    area = f"({part(1, 3)} - if({part(1, 3)} > 666, 2, 1))"
    ssn_number = permuted(f"({area} * 99 + {part(4, 2)} - 1) * 9999 + {part(6, 4)} - 1", 898 * 99, 9999, key + "/ssn")
    ssn = (
        f"element_at(transform(array({ssn_number}), n -> concat_ws('-', "
        f"{pad('n div 989901 + if(n div 989901 >= 665, 2, 1)', 3)}, {pad('n div 9999 % 99 + 1', 2)}, {pad('n % 9999 + 1', 4)})), 1)"
    )

    # All ten digits, whatever area code or exchange they hold; a leading country code stays.
    line = permuted(f"cast(right({digits}, 10) as bigint)", 100000, 100000, key + "/phone")
    phone_digits = f"concat(if(length({digits}) > 10, '1', ''), {pad(line, 10)})"

    # All digits but the last are permuted; the last is the check digit again.
    # The longest has 19 digits, so what is permuted fits a long.
    body = f"substr({digits}, 1, length({digits}) - 1)"
    cards = "".join(
        f"when {n} then {pad(permuted(f'cast({body} as bigint)', 10 ** (n // 2), 10 ** (n - n // 2), key + '/card'), n)} "
        for n in range(12, 19)
    )
    card_digits = (
        f"element_at(transform(array(case length({body}) {cards} end), "
        f"b -> concat(b, (10 - {_luhn_sum('b', 1)} % 10) % 10)), 1)"
    )
    name = f"substring_index({m}, '@', 1)"
    names = permuted_text(name, ["0123456789", LOWER, UPPER], key + "/email")
    access = permuted_text(f"substr({m}, 5)", ["0123456789", UPPER], key + "/access")
    return f"""case
        when {is_a("email")} then concat({names}, '@', substring_index({m}, '@', -1))
        when {is_a("access_key")} then concat(substr({m}, 1, 4), {access})
        when {is_a("ip")} then if(forall({octets}, x -> x < 256), {ip}, {m})
        when {is_a("date")} then if({day} between 0 and {DAYS - 1}, {date}, {m})
        when {is_a("ssn")} then if({part(1, 3)} between 1 and 899 and {part(1, 3)} != 666 and {part(4, 2)} > 0 and {part(6, 4)} > 0, {ssn}, {m})
        when {is_a("phone")} then element_at(transform(array({phone_digits}), d -> {_in_format(m, 'd')}), 1)
        when {is_a("card")} then if({_luhn_sum(digits, 0)} % 10 = 0, {_in_format(m, card_digits)}, {m})
        else {permuted_text(m, ["0123456789abcdef"], key + "/hex")} end"""


def _cards(runs: str, forms: list[str]) -> str:
    """SQL of the card numbers that ``forms`` find in ``runs``, lines of digit groups.

    Only the check digit tells where a card ends and an expiry date or security
    code begins, and a pattern cannot compute it, so the cards are found first
    and then looked for as they are written.
    """
    found = ", ".join(f"regexp_extract_all({runs}, {_text(form)}, 1)" for form in forms)
    return f"filter(array_distinct(concat({found})), c -> {_luhn_sum(_digits('c'), 0)} % 10 = 0)"


def pseudonymise(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """Replace personal data in ``text_column`` and add ``replaced``, how many values changed.

    All other columns stay. A null text stays null with ``replaced`` 0; invalid
    numbers and dates stay as they are. ``key`` is the secret that the
    pseudonyms depend on.

    A text is cut at its matches, the matches are replaced, and the parts are
    joined again, all within the row: nothing is shuffled.
    """
    text = f"`{text_column}`"
    runs = f"array_join(regexp_extract_all({text}, {_text(DIGIT_RUN)}, 0), '\\n')"
    grouped = f"if(_runs != '', {_cards('_runs', GROUPED_CARDS)}, array())"
    one_of = "concat('(?<![0-9])(?:', array_join({}, '|'), ')(?![0-9])')"
    rest = f"if(size(_grouped) > 0, regexp_replace(_runs, {one_of.format('_grouped')}, '\\n'), _runs)"
    other = f"if(_rest != '', {_cards('_rest', OTHER_CARDS)}, array())"
    any_of = (
        f"concat({_text(ANY)}, if(size(_grouped) > 0, concat({_text(r'|(?<!\w)(?:')}, array_join(_grouped, '|'), {_text(r')(?!\w*\d)')}), ''), "
        f"if(size(_other) > 0, concat({_text(r'|(?<!\w)(?:')}, array_join(_other, '|'), {_text(r')(?![\w-]*\d)')}), ''))"
    )
    found = f"regexp_extract_all({text}, _any, 0)"
    gaps = f"split({text}, _any, -1)"
    new = f"transform({found}, m -> {pseudonym('m', key)})"
    parts = F.expr(f"if({text} rlike '[0-9@]', named_struct('found', {found}, 'gaps', {gaps}, 'new', {new}), null)")
    joined = "array_join(zip_with(_parts.gaps, _parts.new, (g, n) -> concat(g, coalesce(n, ''))), '')"
    changed = "aggregate(zip_with(_parts.found, _parts.new, (a, b) -> if(a = b, 0L, 1L)), 0L, (a, b) -> a + b)"
    return (
        docs.withColumn("_runs", F.expr(runs))
        .withColumn("_grouped", F.expr(grouped))
        .withColumn("_rest", F.expr(rest))
        .withColumn("_other", F.expr(other))
        .withColumn("_any", F.expr(any_of))
        .withColumn("_parts", parts)
        .withColumn(text_column, F.expr(f"if(size(_parts.found) > 0, {joined}, {text})"))
        .withColumn("replaced", F.expr(f"coalesce({changed}, 0L)"))
        .drop("_runs", "_grouped", "_rest", "_other", "_any", "_parts")
    )
