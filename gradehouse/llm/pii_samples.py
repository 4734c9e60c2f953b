"""Generate synthetic training examples for the PII model from an unlabelled corpus.

Random names and numbers are inserted into passages of ordinary text. If a value's format or a
context cue identifies it as PII, all its mentions are labelled. Similar values also appear with no
cue and no label, so the model must rely on the links between mentions to predict the labels.
"""

import random
import re
import string
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradehouse.llm.frames import bounded_sample, null_to_empty
from gradehouse.llm.spans import SPANS_SCHEMA
from gradehouse.llm.texts import map_texts

# Placeholders: # is a digit, % an IP octet, ^ a capitalised word, ~ a lowercase word and ? a hex
# string. These formats are PII regardless of context.
UNAMBIGUOUS_FORMATS = {
    "email": [
        "~@~.com",
        "~.~@~.org",
        "~.##@~#.~.net",
        "~ [at] ~ [dot] com",
        "~(at)~.org",
    ],
    "ip": ["%.%.%.%"],
    "card": [
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ],
    "phone": [
        "+# (###) ###-####",
        "+## ## #### ####",
        "(###) ###-####",
        "###-###-####",
    ],
}

# These formats are PII only when preceded by a context cue.
CONTEXT_DEPENDENT_FORMATS = {
    "name": ["^", "^ ^"],
    "phone": ["###-####", "### ####", "#######", "0## #######", "##########"],
}
CONTEXT_CUES = {
    "name": "Mr.|Mrs.|Ms.|Dr.|Prof.|Dear|My name is|Name:|Signed by|Regards,|Sincerely,"
    "|Dear Mr.|Dear Ms.|Signed by Dr.|Herr|Frau|Monsieur|Madame|Señor|Señora",
    "phone": "Call|Call me at|Call us on|Phone:|Phone|Tel.|Tel:|Mobile:|Fax:|Telefon:|Teléfono:",
}

NON_PII_FORMATS = (
    "#|##|###|####|#####|#.#|#.##|##.#|Version #.#|v#.##.#|%.%.%|%.9##.%.%|3##.%.%.%|%.%.%.6##"
    "|####-##-##|##/##/####|##.##.####|##:##|$##.##|#,###,###|####-####|## ## ##|#### ####|(####)"
    '|+##|Order ########|ISBN ###-#-##-######-#|id = "?"|?|www.~.com|~.~|@~|^ ^ ^|^: ^|~. ^|~, ^'
    "|&|*|/|;|–|•|→|€##|§ #|<~>|[~]|«~»|“^”|~'s|~_~|~…"
)

# Punctuation around a mention; the underscore is the placeholder for the mention.
PUNCTUATION_TEMPLATES = (
    """_ _ _ _ _ _ _ _ _. _. _. _, _, _, _! _? _; _: (_) <_> "_" _'s"""
)

# Common words used to build examples that do not come from the corpus.
FILLER_WORDS = """
    a about after agreed all also and are as asked at be but by came can for from had has he her
    his in is it later left me met my new not of on one our said see she that the their then there
    they this to today told us was we went were when which will with wrote yesterday you
"""

# Sampling weight of each scenario. "echo" repeats a single word several times in a row.
SCENARIO_WEIGHTS = {"evident": 6, "cued": 9, "uncued": 3, "harmless": 6, "echo": 2}

MAX_BARE_MENTIONS = 2

PASSAGE_PATTERN = r"\S[^\n]{0,300}(?!\S)"

# Matching passages are excluded because they may contain real PII, which would be mislabelled.
POSSIBLE_PII_PATTERN = r"@|(?:[0-9][^A-Za-z0-9]{0,2}){4}"

PASSAGES_PER_TEXT = 5


def generate_labelled_examples(
    docs: DataFrame, *, text_col: str = "text", max_examples: int = 4000
) -> DataFrame:
    """Deterministically generate up to ``max_examples`` rows of ``text`` and ``spans``.

    Up to half are based on corpus passages, so the model learns the corpus's prose as non-PII.
    """
    max_per_source = max_examples // 2
    texts = docs.select(null_to_empty(text_col).alias("text"))
    passages = (
        bounded_sample(texts, max(max_per_source // PASSAGES_PER_TEXT, 1))
        .select(
            F.explode(F.regexp_extract_all("text", F.lit(PASSAGE_PATTERN), 0)).alias(
                "passage"
            )
        )
        .filter(~F.col("passage").rlike(POSSIBLE_PII_PATTERN))
        .orderBy(F.xxhash64("passage"))
        .limit(max_per_source)
    )
    seeds = docs.sparkSession.range(max_per_source, numPartitions=1).select(
        F.col("id").cast("string")
    )

    def generate_batch(batch: list[bytes]) -> list[tuple]:
        return [
            _generate_example(passage.decode(errors="replace")) for passage in batch
        ]

    example = map_texts(
        F.col("passage"), generate_batch, f"struct<text: string, spans: {SPANS_SCHEMA}>"
    )
    return passages.union(seeds).select(example.alias("example")).select("example.*")


def _generate_example(passage: str) -> tuple[str, list[tuple]]:
    """Insert synthetic values into a passage. An all-digit passage is a seed for filler text."""
    rng = random.Random(passage)
    words = _generate_filler_words(rng) if passage.isdigit() else passage.split()
    mentions = [
        mention for _ in range(rng.randint(1, 3)) for mention in _generate_mentions(rng)
    ]
    insertions = defaultdict(list)
    for mention in rng.sample(mentions, len(mentions)):
        parts = insertions[rng.randint(0, len(words))]
        if parts:
            # Separate mentions with a word so the model does not learn that they tend to be adjacent.
            parts.append((_fill_template(rng.choice(["~ ", "^ ~ "]), rng), None))
        parts += [*mention, (" ", None)]

    text, spans = "", []
    for position, word in enumerate([*words, ""]):
        for part, kind in insertions[position]:
            if kind:
                spans.append((kind, len(text), len(text) + len(part), False))
            text += part
        text += f"{word} "
    return text.rstrip(), spans


def _generate_mentions(rng: random.Random) -> list[list[tuple[str, str | None]]]:
    """Generate the mentions for one random scenario, each as a list of ``(text, kind)`` parts."""

    def make_mention(
        value: str, kind: str | None, cue: str = ""
    ) -> list[tuple[str, str | None]]:
        prefix, suffix = rng.choice(PUNCTUATION_TEMPLATES.split()).split("_")
        return [(cue or prefix, None), (value, kind), (suffix, None)]

    [scenario] = rng.choices(list(SCENARIO_WEIGHTS), list(SCENARIO_WEIGHTS.values()))
    if scenario == "echo":
        repeated_word = _fill_template(rng.choice(["^", "^.", "^,", "~", "~.~"]), rng)
        return [
            make_mention(" ".join([repeated_word] * rng.choice([2, 2, 3, 5, 25])), None)
        ]
    if scenario == "harmless":
        templates = rng.sample(NON_PII_FORMATS.split("|"), 2)
        return [
            make_mention(_fill_template(template, rng), None) for template in templates
        ]
    if scenario == "evident":
        kind = rng.choice(list(UNAMBIGUOUS_FORMATS))
        value = _fill_template(rng.choice(UNAMBIGUOUS_FORMATS[kind]), rng)
        local_part = re.findall(r"[0-9]+[ -][0-9]+$", value) if kind == "phone" else []
        return [
            make_mention(variant, kind)
            for variant in [value, *local_part[: rng.randint(0, 1)]]
        ]

    kind = rng.choice(["name", "name", "phone"])
    value = _fill_template(rng.choice(CONTEXT_DEPENDENT_FORMATS[kind]), rng)
    variants = [value, value.split()[-1]] if kind == "name" else [value]
    repeats = rng.choices(variants, k=rng.randint(0, MAX_BARE_MENTIONS))

    def make_bare_mention(
        variant: str, label: str | None
    ) -> list[tuple[str, str | None]]:
        end_of_sentence = f"{rng.choice(FILLER_WORDS.split())}. "
        return make_mention(variant, label, rng.choice(["", "", end_of_sentence]))

    if scenario == "uncued":
        return [make_bare_mention(variant, None) for variant in [value, *repeats]]
    cue = rng.choice(CONTEXT_CUES[kind].split("|")) + " "
    cued_mention = make_mention(value, kind, rng.choice([cue, cue, cue.lower()]))
    return [cued_mention, *(make_bare_mention(variant, kind) for variant in repeats)]


def _fill_template(template: str, rng: random.Random) -> str:
    def generate_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))

    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: str(rng.randrange(rng.choice([10, 256, 256]))),
        "^": lambda: generate_word().capitalize(),
        "~": generate_word,
        "?": lambda: rng.randbytes(rng.randint(4, 20)).hex(),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _generate_filler_words(rng: random.Random) -> list[str]:
    lengths = [rng.randint(1, 12) for _ in range(rng.randint(0, 4))]
    sentences = (
        " ".join(rng.choices(FILLER_WORDS.split(), k=length)) for length in lengths
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences).split()
