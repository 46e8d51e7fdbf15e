"""Generate synthetic annotated texts for training the PII tagger when no labelled data is available.

The tagger's features are word shape, cue words, repetition and whether a word is common, so random pseudowords
work as names. Each text introduces a few entities, mentions them again without a cue, and surrounds them with
hard negatives: capitalised words, headings, numbers, checksums, and cue words in non-PII contexts.
"""

from random import Random
from string import ascii_letters, ascii_uppercase, digits

from claimloom.llm.mentions import CUES, API_KEY_PREFIXES
from claimloom.llm.ordinary_words import ordinary_words
from claimloom.llm.personal_patterns import Span

# A (kind, text) pair. The kind is None for non-PII text.
_LabelledPart = tuple[str | None, str]

# Separators that follow cues also follow ordinary words, so the tagger does not learn a separator as a cue.
_SEPARATORS = (" ", " ", " ", ", ", ". ", ".\n", ",\n", ": ", '." ', ".)\n")


def generate_synthetic_examples(
    count: int = 300, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``count`` texts annotated with name, account name and secret spans."""
    generator = _ExampleGenerator(seed)
    return [generator.example() for _ in range(count)]


class _ExampleGenerator(Random):
    def example(self) -> tuple[str, list[Span]]:
        filler_words = [self.any_word(0.5) for _ in range(8)]
        entity_generators = self.choices(
            [self.person, self.person, self.account, self.secret], k=self.randint(0, 3)
        )
        phrases = [phrase for generate in entity_generators for phrase in generate()]
        phrases += [
            [(None, self.look_alike(filler_words))] for _ in range(self.randint(6, 11))
        ]
        self.shuffle(phrases)
        text = "".join(
            f"{word.capitalize()} {self.word()}\n" for word in filler_words[:2]
        )
        spans = []
        for phrase in phrases:
            for kind, part in phrase:
                if kind:
                    spans.append((kind, len(text), len(text) + len(part)))
                text += part
            text += (
                self.choice([" ", ", "])
                + self.choice(filler_words)
                + self.choice(_SEPARATORS)
            )
        return text, spans

    def word(self) -> str:
        return (
            "".join(
                self.choice("bdfgklmnprstvz") + self.choice("aeiou")
                for _ in range(self.randint(1, 5))
            )
            + "k"
        )

    def any_word(self, common_word_prob: float) -> str:
        return (
            self.choice(ordinary_words())
            if self.random() < common_word_prob
            else self.word()
        )

    def code(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def cue(self, group: str) -> str:
        return self.choice([str.lower, str.capitalize])(self.choice(CUES[group]))

    def person(self) -> list[list[_LabelledPart]]:
        # A name can start with a common word only after a strong cue, as in 'Dr Green'.
        prefix, common_word_prob = self.choice(
            [
                *[(self.cue("title") + self.choice([" ", ". "]), 0.4)] * 2,
                *[(self.cue("greeting") + self.choice([" ", " ", ", ", ",\n"]), 0)] * 2,
                (
                    self.cue("naming")
                    + self.choice([": ", f" {self.choice(CUES['link'])} "]),
                    0.3,
                ),
                (self.cue("naming") + " ", 0),
            ]
        )
        probs = [common_word_prob, 0.2, 0.2][: self.choice([1, 2, 2, 3])]
        names = [self.any_word(prob).capitalize() for prob in probs]
        introduction = [(None, prefix), ("name", " ".join(names))]
        if len(names) == 2 and self.random() < 0.3:
            introduction = [
                ("name", ".".join(names).lower()),
                (None, f"@{self.word()}.example"),
            ]
        case_transforms = self.choices([str, str, str, str.upper], k=self.randint(0, 3))
        return [
            introduction,
            *(
                [("name", transform(self.choice([*names, " ".join(names)])))]
                for transform in case_transforms
            ),
        ]

    def account(self) -> list[list[_LabelledPart]]:
        name = self.word() + self.choice(
            ["", f"_{self.word()}", self.code(digits, 1, 4)]
        )
        prefix = self.choice(
            ["@", self.cue("account") + self.choice([": ", "=", ' = "'])]
        )
        return [
            [(None, prefix), ("account", name)],
            *[[("account", name)]] * self.randint(0, 2),
        ]

    def secret(self) -> list[list[_LabelledPart]]:
        if self.random() < 0.2:
            return [
                [
                    (
                        "secret",
                        self.choice(API_KEY_PREFIXES)
                        + self.code(ascii_uppercase + digits, 16, 32),
                    )
                ]
            ]
        random_tokens = [
            self.code(digits + "abcdef", 8, 40),
            self.code(ascii_letters + digits, 6, 24) + self.choice(digits),
        ]
        simple_passwords = [
            self.word() + self.code(digits, 1, 3),
            self.any_word(0.5),
            self.code(digits, 4, 18),
        ]
        value = self.choice([*random_tokens, *simple_passwords])
        separators = [": ", "=", ' = "'] + [" ", " is "] * (
            not value.isalpha() and not value.isdigit()
        )
        prefix = self.cue("secret") + self.choice(separators)
        return [
            [(None, prefix), ("secret", value)],
            *[[("secret", value)]] * self.randint(0, 2),
        ]

    def look_alike(self, filler_words: list[str]) -> str:
        filler = " ".join(self.choices(filler_words, k=self.randint(1, 4)))
        cue_word = self.cue(self.choice(["greeting", "naming", "account", "secret"]))
        generic_addressee = " ".join(
            self.any_word(1).capitalize() for _ in range(self.choice([1, 1, 2]))
        )
        prefixes = (
            self.cue("greeting") + self.choice([" ", " ", ", ", ",\n"]),
            self.cue("naming") + " ",
        )
        return self.choice(
            [
                *(
                    prefix
                    + generic_addressee
                    + self.choice(["", f", {filler} {generic_addressee}"])
                    for prefix in prefixes
                ),
                "@" + self.any_word(1),
                filler.capitalize(),
                filler.capitalize(),
                filler.title(),
                filler.upper().replace(" ", self.choice([" ", "! "])),
                self.code(ascii_uppercase, 1, 3),
                self.code(digits, 1, 18)
                + self.choice(["", ".", "-", " "])
                + self.code(digits, 1, 4),
                self.code(
                    self.choice(
                        [
                            digits + "abcdef",
                            ascii_uppercase + digits,
                            ascii_letters + digits,
                        ]
                    ),
                    2,
                    40,
                ),
                self.cue("title") + self.choice([" ", ", ", ". "]) + filler,
                cue_word + self.choice([" ", ", ", " is "]) + filler,
                cue_word + self.choice([". ", ".\n", "? "]) + filler.capitalize(),
                cue_word + " " + self.code(digits, 1, 4),
                self.cue(self.choice(["account", "secret"])) + " " + filler.title(),
                f"{self.word()}.{self.code(digits, 1, 3)}@{self.word()}.example",
                f"{self.choice(filler_words)}@{self.word()}.example",
            ]
        )
