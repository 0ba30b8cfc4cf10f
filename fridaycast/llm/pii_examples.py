"""Generate a small synthetic training set for the PII tagger, for users without their own labelled data.

Sentences are randomly filled templates. All names, numbers and keys are fictitious.
"""

import re
from random import Random
from string import ascii_letters, ascii_uppercase, digits, punctuation

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Value templates. # is a digit, % a hexadecimal digit, ^ an uppercase letter, ? a letter or digit, ~ a word, * any
# capitalised word and & a common given name.
PII_FORMATS = {
    "person": [
        "* *",
        "* *",
        "* ^. *",
        "* *-*",
        "& *",
        "& *",
        "& *",
        "& *",
        "& *",
        "& ^. *",
    ],
    "email": [
        "~ [at] ~ [dot] com",
        "~.~ (at) ~ (dot) org",
        "~ [at] ~.net",
        "~(at)~.com",
    ],
    "phone": [
        "###-###-####",
        "###.###.####",
        "###) ###-####",
        "0### ### ####",
        "0# ## ## ## ##",
    ],
    "national_id": ["###-##-####"],
    "address": ["### * Street", "## * Avenue", "#### * * Road", "# * Lane", "## rue *"],
    "birth_date": ["##/##/19##", "19##-##-##", "##.##.19##"],
    "bank_account": [
        "^^####################",
        "^^##^^^^##############",
        "^^## #### #### #### #### ##",
        "^^## ^^^^ #### #### #### ##",
    ],
    "ip": [
        "%%%%:%%%:%%%%:%%%%:%%%%:%%%%:%%%:%%%%",
        "2###:%%%%:%%:%%%%:%:%%%%:%%%%:%%%%",
    ],
    "secret": ["%" * 32, "%" * 48, "?" * 28, "~_" + "?" * 24],
}
NON_PII_FORMATS = {
    "number": [
        "#",
        "##",
        "###",
        "####",
        "##.##",
        "#,###",
        "######",
        "#" * 10,
        "#" * 13,
        "#" * 16,
        "###-###",
        "##:##",
    ],
    "date": ["##/##/20##", "20##-##-##", "19##-##-##", "##.##.19##", "##/##/19##"],
    "version": [
        "#.##.#",
        "v#.#",
        "###.###.##.###",
        "##.###.#.##",
        "###-#-##-######-#",
        "^^-####",
    ],
    "checksum": ["%" * 32, "%" * 40, "%" * 64],
    "link": ["https://~.com/~", "www.~.org", "~_~.txt"],
    "title": ["* *", "*", "* * *"],
}

# Pipe-delimited phrases that typically precede a value. An empty entry lets the value appear in any context.
CONTEXT_CUES = {
    "person": "Mr. |Mrs. |Ms. |Dr. |Prof. |Dear |my name is |Name: |signed by |Regards, |Herr |Frau |Madame |Señor "
    "|Patient: |Author: |Customer: |Attn: ",
    "email": "|write to |Email: |contact ",
    "phone": "|call |Phone: |Tel. |fax |call me on ",
    "national_id": "|SSN |SSN: |social security number ",
    "address": "|lives at |Address: |ship to ",
    "birth_date": "born |born on |DOB: |date of birth |Date of birth: ",
    "bank_account": "|IBAN |IBAN: |account ",
    "ip": "|from |host ",
    "secret": 'token = "|token: |api_key="|api_key = \'|password: |password = "|secret=|secret = "|Bearer |API key ',
    "number": "|||page |order |about |No. |in ",
    "date": "|on |updated |published on |Date: ",
    "version": "|version |ISBN |build ",
    "checksum": '|commit |sha256: |md5 |checksum = "|id = "',
    "link": "|see |at ",
    "title": '|the |in |of |by |is |from |"|Title: ',
}
COMMON_WORDS = """the of and to in is that for it with as was on be by at this are from a an or not my name me number
key call road de la le les et en un une des du que der die das und den von zu mit el los y es por con""".split()

# Common given names in several languages. A capitalised word after one is a surname, even without a context cue.
GIVEN_NAMES = """Ahmed Alice Ana Andrew Anna Barbara Carlos Charles Daniel David Elena Elizabeth Emily Emma Fatima Hans
Ivan James Jane Jean Jennifer Jessica John José Joseph Juan Julia Karen Laura Linda Lisa Luis Maria Marie Mary Michael
Mohammed Olga Patricia Paul Peter Pierre Priya Richard Robert Sarah Sophie Susan Thomas Wei William Yuki""".split()


def generate_labelled_df(
    spark: SparkSession, n_rows: int = 4000, seed: int = 42
) -> DataFrame:
    """Generate ``text`` sentences with their PII ``spans``. Half are negatives, with no PII or only a look-alike."""
    rows = [
        dict(zip(("text", "spans"), example))
        for example in generate_examples(n_rows, seed)
    ]
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    table = pa.Table.from_pylist(
        rows, pa.schema({"text": pa.string(), "spans": pa.list_(span_type)})
    )
    return spark.createDataFrame(table, LABELLED_SCHEMA)


def generate_examples(
    n_rows: int, seed: int
) -> list[tuple[str, list[tuple[str, int, int]]]]:
    rng = Random(seed)
    return [_generate_example(rng) for _ in range(n_rows)]


def _generate_example(rng: Random) -> tuple[str, list[tuple[str, int, int]]]:
    kind = rng.choice(
        [
            *PII_FORMATS,
            *["person"] * 5,
            "secret",
            *NON_PII_FORMATS,
            "number",
            "title",
            "title",
            *[None] * 4,
        ]
    )
    left_context = _random_prose(rng)
    right_context = _random_prose(rng)
    if kind is None:
        return f"{left_context} {right_context}".strip(), []
    template = rng.choice((PII_FORMATS | NON_PII_FORMATS)[kind])
    cue = rng.choice(CONTEXT_CUES[kind].split("|"))
    value = _fill_format(template, rng)
    cue = "" if "&" in template else cue
    prefix = f"{left_context} {cue}".lstrip() + "(" * (
        value.count(")") - value.count("(")
    )
    suffix = cue[-1] if cue.endswith(("'", '"')) else rng.choice(["", "", ".", ","])
    spans = (
        [(kind, len(prefix), len(prefix) + len(value))] if kind in PII_FORMATS else []
    )
    return f"{prefix}{value}{suffix} {right_context}".rstrip(), spans


def _fill_format(template: str, rng: Random) -> str:
    alphabets = {
        "#": digits,
        "%": "0123456789abcdef",
        "^": ascii_uppercase,
        "?": ascii_letters + digits,
    }

    def fill_placeholder(match: re.Match) -> str:
        if match[0] in alphabets:
            return rng.choice(alphabets[match[0]])
        if match[0] == "&":
            return rng.choice(GIVEN_NAMES)
        return _random_word(rng).capitalize() if match[0] == "*" else _random_word(rng)

    return re.sub(r"[#%^?~*&]", fill_placeholder, template)


def _random_word(rng: Random) -> str:
    letters = (
        rng.choice("aeiouéü" if i % 2 else "bcdfghklmnprstvz")
        for i in range(rng.randint(2, 12))
    )
    return "".join(letters)


def _random_boilerplate(rng: Random) -> str:
    """Generate similar tokens with similar trailing punctuation, mimicking crawled headings, menus, tables and code."""
    templates = rng.sample(
        "~ ~ * * ^^ ^^^^ ^^^^^^^ ~# *## # ???? ~-~ ~'~ ~.~ ~_~".split(), 2
    )
    if rng.random() < 0.3:
        templates[0] = rng.choice([str.lower, str.capitalize])(rng.choice(COMMON_WORDS))
    suffixes = [
        "",
        "",
        "",
        "",
        ",",
        ".",
        *(char * rng.randint(1, 3) for char in rng.sample(punctuation, 4)),
    ]
    suffixes = rng.sample(suffixes, rng.randint(1, 3))
    return " ".join(
        _fill_format(template, rng) + rng.choice(suffixes)
        for template in rng.choices(templates, [4, 1], k=10)
    )


def _random_repeated_tokens(rng: Random) -> str:
    """Repeat one random token several times.

    A linear-chain CRF cannot track span length, so it needs these negatives to learn not to extend spans over repeats.
    """
    common_word = rng.choice(COMMON_WORDS)
    address_part = rng.choice(rng.choice(PII_FORMATS["address"]).split())
    token = _fill_format(
        rng.choice(
            [
                "*",
                "&",
                "^",
                "~",
                address_part,
                address_part,
                address_part,
                common_word,
                common_word.title(),
            ]
        ),
        rng,
    )
    return " ".join([token + rng.choice(["", "", ",", "."])] * rng.randint(4, 12))


def _random_prose(rng: Random) -> str:
    """Generate short filler text with no PII."""
    if rng.random() < 0.3:
        return (
            _random_boilerplate(rng)
            if rng.random() < 0.8
            else _random_repeated_tokens(rng)
        )
    words, capitalize_next = [], rng.random() < 0.5
    for _ in range(rng.randint(0, 7)):
        word = rng.choice(
            [
                rng.choice(COMMON_WORDS),
                _random_word(rng),
                _random_word(rng) * rng.choice([1, 1, 1, 3]),
            ]
        )
        suffix = rng.choice(["", "", "", "", "", "", "", ",", ".", ".", ":"])
        words.append((word.capitalize() if capitalize_next else word) + suffix)
        capitalize_next = suffix == "."
    return " ".join(words)
