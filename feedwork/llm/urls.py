"""Judging pages by their address: host and path rules, then a weighted vocabulary.

An Aho-Corasick automaton finds all vocabulary terms in one pass over the
address. A term counts only where it stands alone, between characters that are
neither letters nor digits, or where the whole word around it is run together from
terms, plain words and numbers. One strict term, or several different soft terms,
block a page. Rules on host and path come first: the longest fitting rule decides.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words that say little alone but name junk when the second follows the first, by category.
PAIRS = (
    # Gambling
    ("free live online mobile sport sports crypto bonus", "bet bets betting poker slots roulette blackjack bingo"),
    ("bet bets betting poker slots roulette blackjack bingo", "online live free bonus win"),
    ("pari paris", "sportif sportifs"), ("machine machines", "a-sous"), ("apuesta apuestas", "deportiva deportivas online gratis"),
    ("online", "wetten apuestas tragaperras spielautomaten"),
    # Pharmacy
    ("cheap buy order discount generic diet slimming", "pill pills meds viagra cialis levitra tramadol xanax steroids"),
    ("pill pills meds viagra cialis levitra tramadol xanax steroids", "cheap online discount"),
    ("cheap discount online canadian", "pharmacy pharmacies"),
    ("pillen viagra cialis potenzmittel", "kaufen bestellen billig günstig guenstig rezeptfrei"),
    ("acheter comprar", "pilules pastillas viagra cialis"), ("pilules pastillas viagra cialis", "pas-cher baratas barato"),
    # Adult
    ("adult sex nude naked erotic sexy", "x video videos movie movies film films chat chats cam cams webcam webcams pics site sites shop shops"),
    # Advertising
    ("ad ads advert adverts banner banners popup popups", "track tracker trackers tracking server servers click clicks network networks"),
    ("track tracker tracking click clicks banner banners popup popups", "ad ads"),
    # Spam
    ("spam link links click content backlink backlinks", "farm farms"), ("buy cheap free", "backlinks followers"))
#: Well-known names of junk sites and advertising services that no general term gives away.
NAMES = ("xvideos", "xnxx", "xhamster", "redtube", "brazzers", "chaturbate", "livejasmin", "stripchat", "bongacams", "adultfriendfinder",
         "ashleymadison", "bet365", "bwin", "betfair", "betway", "betsson", "unibet", "ladbrokes", "williamhill", "pokerstars", "partypoker",
         "draftkings", "fanduel", "tipico", "winamax", "1xbet", "slotomania", "doubleclick", "googlesyndication", "adnxs", "adservice",
         "popads", "popcash", "propellerads", "exoclick", "adsterra", "taboola", "outbrain")
#: Plain words that terms are often run together with.
PLAIN = ("all", "and", "best", "big", "city", "club", "deal", "deals", "direct", "for", "game", "games", "gold", "golden", "grand", "guide",
         "hub", "king", "kings", "land", "lucky", "mega", "my", "new", "news", "now", "online", "palace", "party", "planet", "pro", "red",
         "review", "reviews", "royal", "shop", "site", "sites", "star", "stars", "store", "super", "the", "today", "top", "tube", "video",
         "videos", "vip", "web", "world", "you", "your", "zone")
#: Terms that block on their own. A hyphen stands for any of :data:`JOINTS`.
STRICT = (*NAMES, "porn", "porno", "pornos", "xxx", "hentai", "milf", "milfs", "escort", "escorts", "camgirl", "camgirls", "sexcam", "sexcams",
          "casino", "casinos", "kasino", "sportwetten", "popunder", "popunders",
          *(f"{a}-{b}" for first, second in PAIRS for a in first.split() for b in second.split()))
#: Terms that block together with others. Forms of one term, also in other languages, count once.
SOFT = ("adult", "ads adverts", "backlink backlinks", "banner banners", "bet bets wette wetten apuesta apuestas", "betting", "bingo",
        "blackjack", "bonus bonuses boni", "cams", "cialis", "dating", "erotic erotica erotik erotique érotique erotico erótico",
        "free gratis gratuit gratuite gratuits gratuites kostenlos kostenlose", "gamble gambler gamblers", "gambling glücksspiel gluecksspiel",
        "girls", "hot", "jackpot jackpots", "levitra", "live", "nude nudes nackt nackte desnuda desnudas", "payday", "pill pills pillen pilules pastillas",
        "poker", "popup popups", "potenzmittel", "roulette", "sex sexe sexo", "sexy", "slots spielautomaten tragaperras", "viagra", "win")
#: What may stand between the words of a term.
JOINTS = ("", "-", "_", ".")
#: Different soft terms that block.
SOFT_LIMIT = 2
#: ``(verdict, host, path)``: a rule fits its host with all subdomains, and paths that begin with its path.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next slash, question mark or hash, A to Z lower-cased."""
    host = F.regexp_extract(url, r"^[\s\S]*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://[^/?#]*([^?#]*)", 1), F.lit(""))


@cache
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word in (*PLAIN, *"0123456789"):
        found.add_word(word, (None, len(word), False))
    for terms, outright in ((soft, False), (strict, True)):
        for term in terms:
            for form in term.split():
                for joint in JOINTS:
                    word = form.replace("-", joint)
                    found.add_word(word, (term, len(word), outright))
    found.make_automaton()
    return found


def _standing(address: str, found: list[tuple]) -> Iterator[tuple]:
    """Those of the ``(start, stop, ...)`` spans that others join, without a gap, to both ends of the word around them."""
    joined, reached = [], set()
    for span in sorted(found, key=lambda s: s[0]):
        if span[0] in reached or not address[span[0] - 1:span[0]].isalnum():
            reached.add(span[1])
            joined.append(span)
    reached = set()
    for span in sorted(joined, key=lambda s: -s[1]):
        if span[1] in reached or not address[span[1]:span[1] + 1].isalnum():
            reached.add(span[0])
            yield span


def is_blocked(address: str, strict: tuple[str, ...] = STRICT, soft: tuple[str, ...] = SOFT, limit: int = SOFT_LIMIT) -> bool:
    """Whether a lower-cased address has one strict term or ``limit`` different soft ones, each standing as a word."""
    found = [(last - length + 1, last + 1, term, outright) for last, (term, length, outright) in _automaton(strict, soft).iter(address)]
    seen = set()
    for _, _, term, outright in _standing(address, found):
        if outright:
            return True
        seen.add(term)
    return len(seen - {None}) >= limit


def vocabulary_blocks(address: Column, strict: Sequence[str] = STRICT, soft: Sequence[str] = SOFT,
                      limit: int = SOFT_LIMIT) -> Column:
    strict, soft = tuple(strict), tuple(soft)

    @F.arrow_udf("boolean")
    def blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for addresses in batches:
            yield pa.array([is_blocked(a.lower(), strict, soft, limit) for a in addresses.to_pylist()], pa.bool_())
    return blocks(address)


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """The verdict on every row of ``pages``: that of the longest fitting rule, else the vocabulary's.

    The vocabulary sees the whole address behind ``://``, query included. A null
    address, or one without ``://``, has an empty host and path, fits no rule and is allowed.
    Returns ``page_id, host, path, rule, verdict``.
    """
    parts = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"),
                         url_path(F.col(url_col)).alias("path"),
                         F.coalesce(F.regexp_extract(url_col, r"^[\s\S]*?://([\s\S]*)$", 1), F.lit("")).alias("address"))
    ruled = [F.when(((F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host)))
                    & F.startswith(F.col("path"), F.lit(path)), F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")))
             for verdict, host, path in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    judged = parts.withColumns({"ruled": F.coalesce(*ruled), "blocked": vocabulary_blocks(F.col("address"))})
    return judged.select("page_id", "host", "path", F.col("ruled.rule").alias("rule"), F.coalesce(
        "ruled.verdict", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"))
