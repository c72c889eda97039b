"""Synthetic sentences with labelled PII, used to train the span model when no annotated data is available.

All values are randomly generated rather than taken from real people. The surrounding words are random letters, which
prevents the model from overfitting to any one language.
"""

from __future__ import annotations

import re
import string
from random import Random

from lurelens.llm.span_crf import Example, Span
from lurelens.llm.span_features import GIVEN_NAMES

# Template syntax: <...> is the labelled span, # a digit, ?(a|b) either a or b, and {name} a random field.
_ENTITY_TEMPLATES = {
    "email": (
        "<{local}@{word}.{word}>",
        "<{local}@{word}#.{word}.{word}>",
        "<{local}@{word}?(-|.){word}.{word}>",
        "<{local} @ {word}.{word}>",
    ),
    "ip": (
        "<{byte}.{byte}.{byte}.{byte}>",
        "?(ip|host|from) <{byte}.{byte}.{byte}.{byte}>:####",
        "<2001:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}>",
        "<fe80::{hex4}:{hex4}>",
    ),
    "card": (
        "<################>",
        "<#### #### #### ####>",
        "<####-####-####-####>",
        "card <3### ###### #####>",
    ),
    "phone": (
        "<+# (###) ###-####>",
        "<+## ?(##|###) ?(#######|#### ####|### ###)>",
        "<+###########>",
        "<(###) ###-####>",
        "<###?(-###-|.###.)####>",
        "?(phone|tel|call|mobile)?(|:|.) <0## ?(#######|#### ####)>",
    ),
    "ssn": ("<###-##-####>", "?(SSN|ssn)?(|:) <#########>"),
    "iban": (
        "<?(DE|GB|FR|ES)####################>",
        "<?(DE|GB|FR|ES)## #### #### #### #### ##>",
    ),
    "secret": (
        '?(token|secret|api_key|password) = "<{key}>"',
        "?(token|secret|api_key|password|pwd)?(=|: )<{key}>",
        "?(password|passwd|pwd)?(=|: )<{word}?(|#|##)>",
        "<AKIA{capitals}>",
        "<?(ghp_|sk-){key}>",
    ),
    "name": (
        "?(Mr|Mrs|Ms|Dr|Prof)?(.|) <{name}>",
        "?(Herr|Frau|Madame|Monsieur) <{name}>",
        "?(name is|Name:) <{name}>",
        "<{given} {titled}>",
        "<{given} ?({initial}. |{given} |{titled}-|van |von |de |de la |van der ){titled}>",
        "?(Signed|signed|Written|written|Posted|posted|Reviewed|reviewed) by <?({given}|{titled}) {titled}>",
        "?(Dear|Regards,|regards,|Sincerely,|Author:|Attn:) <?({given}|{titled}) {titled}>",
    ),
}

# Names have the most templates and the least structure, so they are sampled three times as often as each other kind.
_SAMPLED_KINDS = (*_ENTITY_TEMPLATES, "name", "name")

# Hard negatives: strings that contain digits, capitals or cue words but are not PII.
_NEGATIVE_TEMPLATES = (
    "#",
    "?(##|###|#####|######|########)",
    "?(19|20)##",
    "20##-0#-1#",
    "1#?(.0#.|/0#/)20##",
    "1#:3#?(|:2#)",
    "?(version |Version |v|)#.#?(|.#|.##)",
    "?($|€|)#,###?(|.##|,###)",
    "##.#%",
    "##.####, ##.####",
    "19##-20##",
    "pp. ###-###",
    "?(## ## ### #|# # # # # #|19## 19## 20##|### ###)",
    "9##.{byte}.4##.{byte}",
    "1#########?(|###)",
    "ISBN 978-#-###-#####-#",
    "?(order|invoice|tracking|serial) ?(############|################)",
    "?(commit |sha |md5 |){hex}",
    "{word}#",
    "{word} ?(=|+|-) ##",
    "@{word}",
    "https://{word}.{word}/####/{word}",
    "?(name|token|secret|password|ms|dr) {word} {word}",
    "?(the |in |by |of |){titled} {titled}?(|| {titled})",
    "{word}?(.|!) {titled} {titled}",
    "{stutter}",
    "?(Saint|San|Lake|Mount|Hurricane) {given}",
)

_SUFFIXES = ("",) * 14 + (
    ",",
    ",",
    ".",
    ".",
    ";",
    "?",
    "!",
    "!!",
    " |",
    " -",
    "***",
    "###",
    "%%%",
    "&&&",
    "$$$",
    ")",
)


class _ExampleGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)

    def _of(self, alphabet: str, *lengths: int) -> str:
        return "".join(self.random.choices(alphabet, k=self.random.choice(lengths)))

    def _field(self, name: str) -> str:
        digit = self._of(string.digits, 1)
        hex_digits = string.hexdigits[:16]
        match name:
            case "word":
                return self._of(string.ascii_lowercase, *range(1, 12))
            case "local":
                return self.fill("{word}?(|.##|##|.{word}|_{word}|+{word})")
            case "titled":
                return self._of(string.ascii_lowercase, *range(2, 12)).title()
            case "stutter":
                return " ".join([self._field("titled")] * self.random.randint(2, 5))
            case "initial":
                return self._of(string.ascii_uppercase, 1)
            case "given":
                return self.random.choice(GIVEN_NAMES.split()).title()
            case "name":
                return self.fill("?(||{titled} |{titled} |{given} ){titled}")
            case "byte":
                return str(self.random.randrange(256))
            case "hex4":
                return self._of(
                    self.random.choice([hex_digits, string.digits]), 4, 4, 3, 1
                )
            case "hex":
                return self._of(hex_digits, 6, 31, 39, 63) + digit
            case "capitals":
                return self._of(string.ascii_uppercase + string.digits, 15) + digit
            case _:
                alphabet = self.random.choice(
                    [
                        hex_digits,
                        hex_digits.upper(),
                        string.ascii_letters + string.digits,
                    ]
                )
                return self._of(alphabet, 11, 17, 23, 31, 39) + digit

    def fill(self, template: str) -> str:
        template = re.sub(
            r"\?\(([^()]*)\)",
            lambda match: self.random.choice(match[1].split("|")),
            template,
        )
        template = re.sub("#", lambda _: self._of(string.digits, 1), template)
        return re.sub(r"\{(\w+)\}", lambda match: self._field(match[1]), template)

    def example(self) -> Example:
        text, spans = "", []
        for _ in range(self.random.randint(1, 7)):
            random_value = self.random.random()
            if random_value < 0.27:
                kind = self.random.choice(_SAMPLED_KINDS)
                prefix, value, suffix = re.split(
                    "[<>]", self.fill(self.random.choice(_ENTITY_TEMPLATES[kind]))
                )
                spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
                text += prefix + value + suffix
            elif random_value < 0.45:
                text += self.fill(self.random.choice(_NEGATIVE_TEMPLATES))
            else:
                text += self.random.choice([str.lower] * 5 + [str.title, str.upper])(
                    self._field("word")
                )
            text += self.random.choice(_SUFFIXES) + " "
        return text, spans


def generate_synthetic_examples(count: int = 5000, seed: int = 0) -> list[Example]:
    """Generate ``count`` labelled examples, deterministically for a given ``seed``."""
    generator = _ExampleGenerator(seed)
    return [generator.example() for _ in range(count)]
