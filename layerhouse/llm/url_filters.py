"""URL filters: pattern rules indexed by their rarest literal token.

A rule is a regular expression with the literal tokens (runs of letters and
digits) that every matching URL holds.  The token that is rarest among all
URLs is the rule's key.  The tokens of a URL fetch the rules with these keys,
and only those run.  The cost of a URL follows the few rules it fetches, not
the length of the rule list.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.llm.license_scan import UPPER
from layerhouse.llm.text import read_table

# Workers that can't import this package get the functions themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKEN = re.compile("[a-z0-9]+")


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in host and path, joined.  ``site`` names a rule
    for a host and path prefix; it goes before rules without one."""

    pattern: str
    verdict: str
    literals: tuple[str, ...]
    site: str | None = None


def site_rule(site: str, verdict: str) -> Rule:
    """A rule for the host before the first slash of ``site``, with all its
    subdomains, and for paths that start with the rest."""
    host, slash, path = site.partition("/")
    # The last token of a path prefix may go on in the URL, so it is no key.
    whole = re.sub("[a-z0-9]+$", "", (slash + path).lower())
    return Rule(rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", verdict,
                tuple(TOKEN.findall(host)) + tuple(TOKEN.findall(whole)), site)


def word_rule(word: str, verdict: str = "block") -> Rule:
    """A rule for URLs that hold ``word`` as a token of the host.  Two letters
    at its end are a country, not a word."""
    end = "(?=[-.])" if len(word) == 2 else "(?![a-z0-9])"
    return Rule(rf"^(?:[^/]*[^a-z0-9/])?{word}{end}", verdict, (word,))


SITE_RULES = (site_rule("net/", "block"), site_rule("example.net/en/", "allow"),
              site_rule("example.com/de/", "block"), site_rule("org/fr/", "allow"))
# Words in host names that mark sites of no use as text, by kind.  Words that
# other sites use as often, such as "track", "slot" or "tracker", are left out.
HOST_WORDS = {
    "advertising": "ad ads advert adverts advertise advertiser advertisers advertising advertisement advertisements "
                   "adclick adclicks adexchange adexchanges adnetwork adnetworks adserve adserver adservers adserving "
                   "adservice adservices adsystem adsystems adtech banners popunder popunders sponsoredlinks",
    "tracking": "adtrack adtracker adtrackers adtracking clicktrack clicktracker clicktrackers clicktracking remarketing "
                "retarget retargeting telemetry tracking trackingpixel trackingpixels webtracker webtrackers webtracking",
    "gambling": "baccarat bet bets betting bettor bettors bingo blackjack bookie bookies bookmaker bookmakers casino casinos "
                "gamble gambler gamblers gambles gambling jackpot jackpots lotteries lottery lotto lottos poker roulette "
                "slots sportsbet sportsbets sportsbetting sportsbook sportsbooks wager wagering wagers",
    "adult": "adult adults camgirl camgirls cybersex erotic erotica escort escorts fetish fetishes hentai hookup hookups "
             "milf milfs naked nsfw nude nudes nudity porn porno pornographic pornography pornos pornstar pornstars sex "
             "sexcam sexcams sexchat sexchats sexy stripper strippers striptease swinger swingers xxx",
    "medicines": "cialis kamagra levitra oxycontin phentermine pill pills tramadol viagra xanax",
    "piracy": "crack cracks keygen keygens nulled pirated serialz torrent torrenting torrents warez",
    "loans": "cashadvance cashadvances fastcash payday paydayloan paydayloans paydays quickcash quickloan quickloans",
    "spam": "backlink backlinks clickbait clickbaits contentfarm contentfarms linkfarm linkfarms spam spammer spammers "
            "spamming spammy spams",
}
# What host names often write together with such a word.
BEFORE = ("best", "buy", "cheap", "free", "live", "my", "online", "real", "the", "top", "web")
AFTER = ("city", "club", "hub", "live", "online", "shop", "site", "sites", "store", "world", "zone")


def host_words() -> list[str]:
    """All words of ``HOST_WORDS``, alone and, from three letters on, in compounds."""
    alone = " ".join(HOST_WORDS.values()).split()
    long = [w for w in alone if len(w) > 2]
    return sorted({*alone, *(b + w for b in BEFORE for w in long), *(w + a for a in AFTER for w in long)})


RULES = SITE_RULES + tuple(map(word_rule, host_words()))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both are empty for NULL
    and where ``://`` is missing."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, UPPER, UPPER.lower()), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rarest_tokens(urls: DataFrame, rules: Sequence[Rule]) -> list[str]:
    """The key of each rule: of its literals the one that the fewest rows of
    ``urls`` (host, path) hold; '' for a rule without literals."""
    # A single literal is the key however many rows hold it.
    literals = sorted({t for r in rules if len(r.literals) > 1 for t in r.literals})
    tokens = F.array_distinct(F.split(F.lower(F.concat_ws("/", "host", "path")), "[^a-z0-9]+"))
    counts = dict(urls.select(F.explode(F.array_intersect(tokens, F.lit(literals))).alias("t"))
                  .groupBy("t").count().collect()) if literals else {}
    return [min(r.literals, key=lambda t: (counts.get(t, 0), t), default="") for r in rules]


def filter_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, default: str = "allow",
                id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per row of ``pages``: its id, ``host``, ``path``, ``rule`` (the
    site rule that decided, else NULL) and ``verdict``.

    Of the site rules that fit, the longest decides.  Without one, any other
    matching rule with a verdict unlike ``default`` decides, else ``default``.
    URLs that are NULL or have no ``://`` fit no site rule."""
    host, path = url_parts(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    keys = rarest_tokens(urls, rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Most rules of a long list are never fetched, so patterns are compiled at first use.
        index, compiled = defaultdict(list), cache(re.compile)
        for key, rule in zip(keys, rules):
            index[key].append(rule)
        for batch in batches:
            sites, verdicts = [], []
            for h, p in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                target = h + p
                fetched = [r for t in {"", *TOKEN.findall(f"{h}/{p}".lower())} for r in index.get(t, ())]
                fits = [r for r in fetched if compiled(r.pattern).search(target)]
                site = max((r for r in fits if r.site), key=lambda r: (len(r.site), r.site), default=None)
                sites.append(site and site.site)
                other = {r.verdict for r in fits} - {default}
                verdicts.append(site.verdict if site else min(other, default=default))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sites, pa.string()), pa.array(verdicts, pa.string())],
                ["id", "host", "path", "rule", "verdict"])

    kind = pages.schema[id_col].dataType.simpleString()
    return (urls.mapInArrow(judge, f"id {kind}, host string, path string, rule string, verdict string")
            .withColumnRenamed("id", id_col))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which crawled pages may be used, judged by their URL."""
    return filter_urls(read_table(spark, source_dir, "pages"))
