"""Labeling functions (voters) for toxicity. Each one either fires, voting for its class, or abstains.

Voters can be noisy, since the label model estimates how reliable each one is.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from weirgate.llm.lexicons import TokenizedTexts

# Common abusive English terms by category, plus courtesy terms. Other languages rely on the mined lexicon.
INSULTS = "clown coward cretin dimwit fool freak idiot idiots imbecile jerk loser losers moron morons".split()
CONTEMPT = "brainless despicable disgusting dumb idiotic ignorant pathetic repulsive stupid ugly worthless".split()
DEHUMANIZING = "cockroaches filth garbage parasite parasites scum scumbag subhuman trash vermin".split()
PROFANITY = (
    "asshole bastard bitch bullshit crap damn dickhead fuck fucking piss shit".split()
)
VIOLENCE = "choke exterminate kill lynch murder punch shoot slaughter stab strangle torture".split()
COURTESY = "appreciate grateful kindly please regards sincerely sorry thank thanks welcome".split()

ABUSE = INSULTS + CONTEMPT + DEHUMANIZING + PROFANITY


@dataclass(frozen=True)
class LexiconVoter:
    """Fires if the terms match at least ``least_hits`` words and at least a ``least_share`` fraction of all words."""

    name: str
    terms: Sequence[str]
    least_hits: int = 1
    least_share: float = 0.0
    toxic: bool = True

    def fires(self, tokens: TokenizedTexts) -> np.ndarray:
        hits = np.bincount(tokens.hits(self.terms)[0], minlength=len(tokens.counts))
        return (hits >= self.least_hits) & (hits >= self.least_share * tokens.counts)


@dataclass(frozen=True)
class PatternVoter:
    """Fires if an RE2 pattern matches the lowercased text."""

    name: str
    pattern: str
    toxic: bool = True

    def fires(self, tokens: TokenizedTexts) -> np.ndarray:
        return pc.match_substring_regex(tokens.lowered, self.pattern).to_numpy(
            zero_copy_only=False
        )


Voter = LexiconVoter | PatternVoter

HANDWRITTEN_VOTERS = (
    LexiconVoter("insult", INSULTS),
    LexiconVoter("contempt", CONTEMPT),
    LexiconVoter("dehumanizing", DEHUMANIZING),
    LexiconVoter("profanity", PROFANITY),
    LexiconVoter("violence", VIOLENCE, least_hits=2),
    LexiconVoter("sustained_abuse", ABUSE, least_hits=2),
    LexiconVoter("courtesy", COURTESY, least_hits=2, toxic=False),
    PatternVoter(
        "name_calling",
        rf"\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:{'|'.join(ABUSE)})\b",
    ),
    PatternVoter(
        "threat",
        r"\b(?:i|we)(?:'ll| will| am going to| are going to) (?:beat|destroy|hurt|kill) you\b",
    ),
    PatternVoter(
        "dismissal",
        r"\b(?:drop dead|get lost|go to hell|kill yourself|nobody likes you|shut up)\b",
    ),
    PatternVoter("masked_word", r"\b[a-z]{1,2}[*#]{1,4}[a-z]{1,4}\b"),
    PatternVoter("citation", r"\b(?:according to|doi:|et al\.|isbn )", toxic=False),
)


def build_lexicon_voters(lexicon: Sequence[str]) -> list[Voter]:
    """Build voters with increasingly strict thresholds for a lexicon mined from labeled data."""
    return [
        LexiconVoter("mined_once", lexicon),
        LexiconVoter("mined_twice", lexicon, least_hits=2),
        LexiconVoter("mined_densely", lexicon, least_hits=2, least_share=0.005),
    ]
