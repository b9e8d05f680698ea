"""A small labelled URL table: made-up addresses of kinds that a corpus wants and doesn't want.

A site is named after what it offers.  Unwanted are gambling, pills, adult pages,
advertising trackers, link farms and get-rich offers; wanted is whatever else people write
about.  Around these words both classes use the same further words, domains and
forms of address, which therefore say nothing.  A site may also give itself away
only in the path of a page, and most sites have names that mean nothing.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession

UNWANTED = """
casino poker roulette jackpot slots blackjack baccarat bingo betting bets bookmaker sportsbook lottery gambling wager
viagra cialis pharmacy pills tramadol steroids painkillers slimming botox porn xxx sex adult nude webcams escorts hentai
adserver ads adclick popunder trackers clicktrack banners spam backlinks linkfarm seolinks traffic payday loans forex
replica giveaway crypto airdrop
""".split()

WANTED = """
news herald gazette tribune weather climate energy physics chemistry biology medicine hospital nursing dentist pediatrics
history museum archive heritage archaeology library poetry novels literature language grammar dictionary translation
school college university courses teaching science research journal mathematics statistics astronomy geology ocean
python database software engineering robotics hardware network security compiler algorithms
cooking recipes bakery vegetables garden forest farming animals birds horses fishing hiking climbing cycling football
tennis chess running swimming travel railway airport shipping bridges harbour village council parliament election
justice taxes insurance banking economy market housing furniture woodwork knitting pottery painting photography
cinema theatre orchestra guitar piano folk radio television family parenting wedding church charity volunteers
""".split()

AROUND = "best my online top world the direct club house central 24 daily first royal hub zone smart green open north better".split()
DOMAINS = "com org net de co.uk io info fr ru es online it".split()
SYLLABLES = "ba den ko mar lin ri sel vor tan us pe gal mo nik ha ster ju wey do fra lo zen ki bru sa vel ti mond cha ros".split()

FORMS = ["https://www.{a}{word}.{d}/", "http://{word}{x}.{d}/{b}/page-{n}.html", "https://{word}-{a}.{d}/index.php?id={n}", "https://{x}-{word}.{d}",
         "http://{word}{n}.{d}/{x}-{b}", "https://{word}.{x}.{d}/{y}", "https://{a}{word}{b}.{d}/{n}", "http://{x}{word}.{y}.{d}/{a}",
         "https://{x}{a}.{d}/{b}/{word}-{y}", "https://{x}.{d}/{word}/{n}/", "https://{word}s.{d}/{x}", "https://my{word}.{d}/{x}/{b}",
         "https://{word}{y}.{d}/{n}", "http://{x}.{d}/{y}/{word}", "https://{a}-{x}-{word}.{d}/", "https://{word}-{x}.{y}.{d}/{n}.html"]


def _addresses(word: str, meaning: bool = True) -> list[str]:
    """Addresses of sites named after ``word``, or without ``meaning``; a checksum picks what stands around it."""
    def picked(words: list[str], use: str) -> str:
        return words[crc32(f"{word} {use}".encode()) % len(words)]

    def name(use: str) -> str:
        return "".join(picked(SYLLABLES, f"{use}{part}") for part in range(2 + crc32(use.encode()) % 2))

    return [form.format(word=word if meaning else name(f"w{k}"), a=picked(AROUND, f"a{k}"), b=picked(AROUND, f"b{k}"), d=picked(DOMAINS, f"d{k}"), x=name(f"x{k}"), y=name(f"y{k}"),
                        n=crc32(f"{word} {k}".encode()) % 400) for k, form in enumerate(FORMS)]


def labelled_urls(spark: SparkSession) -> DataFrame:
    """Rows ``(url, blocked)``; ``blocked`` is 1 for unwanted addresses."""
    rows = [f"('{url}', {blocked})" for blocked, words in ((1, UNWANTED), (0, WANTED)) for word in words for url in _addresses(word)]
    rows += [f"('{url}', 0)" for word in WANTED for url in _addresses(f"{word} nameless", meaning=False)]
    return spark.sql(f"select * from values {', '.join(rows)} as t(url, blocked)")
