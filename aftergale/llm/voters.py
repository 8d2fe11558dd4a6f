"""Heuristic labelling functions for toxicity. Each votes or abstains, and may be noisy."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Voter:
    """Votes on a text that contains any of ``terms`` or matches the RE2 ``pattern``.

    A term is a lowercase word, or a four- or six-letter prefix followed by ``*``.
    """

    name: str
    terms: tuple[str, ...] = ()
    pattern: str | None = None
    says_toxic: bool = True


def _make_lexicon_voter(name: str, terms: str, says_toxic: bool = True) -> Voter:
    return Voter(name, tuple(terms.split()), says_toxic=says_toxic)


# Voters for common English markers of abuse, plus two for non-toxic text. Lexicons for the
# languages in the corpus are induced from its labelled documents.
ENGLISH_VOTERS = (
    _make_lexicon_voter(
        "name_calling",
        "idiot idiots moron morons imbeci* cretin* loser losers jerk jerks",
    ),
    _make_lexicon_voter(
        "belittling", "stupid* dumb brainless pathetic worthless incompetent"
    ),
    _make_lexicon_voter(
        "dehumanising", "scum* vermin filth subhuman parasites cockroaches"
    ),
    _make_lexicon_voter("revulsion", "disgusting revolting repulsive vile despicable"),
    _make_lexicon_voter(
        "profanity", "fuck* shit* bitch bitches asshol* bastar* dickhead"
    ),
    Voter(
        "direct_insult",
        pattern=r"(?i)\byou(?:'re| are)? (?:(?:such|an?|so) )*(?:idiot|moron|fool|stupid|ugly)",
    ),
    Voter(
        "dismissal",
        pattern=r"(?i)\b(?:shut up|get lost|go to hell|drop dead|screw you)\b",
    ),
    Voter(
        "threat",
        pattern=r"(?i)\b(?:kill|hurt|beat|stab|shoot|destroy) (?:you|yourself)\b",
    ),
    Voter(
        "masked_profanity",
        pattern=r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole)",
    ),
    Voter("shouting", pattern=r"\b[A-Z]{2,}(?: [A-Z]{2,}){2,}!"),
    _make_lexicon_voter(
        "courtesy", "please thanks thank grateful kindly sincerely", says_toxic=False
    ),
    Voter(
        "legal_notice",
        pattern=r"(?i)\b(?:licensed under|all rights reserved|terms of use)\b",
        says_toxic=False,
    ),
)
