"""The URL model: its n-grams against plain ones, and its verdicts on addresses that it wasn't trained on."""

from pyspark.sql import functions as F

from epiflow.llm.url_filter import fit_url_model, judge_urls, ngrams
from epiflow.llm.url_labels import labelled_urls

# All addresses are made up for the test; some wanted ones look suspicious on purpose.
UNWANTED = """
https://royalslotsvegas.com/ http://www.bestonlinecasinos.co.uk/bonus https://luckypoker88.net/join https://pillsdirect.biz/order https://buyviagra100.com/
http://mega-jackpots.io/spin https://sexyblondes.tv/videos https://freepornmovies.xxx/ https://hotwebcamgirls.com/live https://ads.metricsnet.com/pixel.gif https://track.adserving.net/c?id=1
https://cheapbacklinks4u.info/ http://seo-linkbuilders.info/backlinks https://fastpaydayloan.us/apply https://bet365bonus.ru/ https://sportsbetting-tips.com/odds
https://replicawatches.shop/rolex https://cryptogiveaway.live/elon https://medsonline-pharmacy.to/ https://adultfriends.club/ https://roulettestrategy.bet/win
https://johnsblog.net/casino/free-spins http://cdn.popunderads.com/js https://nudecelebs.tv/ https://lottery-winner.claims/prize
""".split()
WANTED = """
https://www.smithsonianmag.org/science https://stadtbibliothek-koeln.de/ https://blog.rustyengineer.dev/2021/05/async https://recettes-grandmere.fr/tarte https://elpais-noticias.es/economia/
https://docs.pandastools.org/en/stable/ http://www.thamesrowing.co.uk/fixtures https://kids-museum.org/visit https://jazzarchive.net/coltrane https://www.mountainrescue.ch/news
https://theguardianpost.com/world/2020/jan/01/fires https://quantumnotes.io/lectures/3 https://parish-council.gov.uk/minutes.pdf https://gardenersforum.com/t/roses/1234 https://osm-maps.org/
https://www.maxplanck-physik.de/ https://cs.university.edu/~knuth/ https://homebrewwiki.org/wiki/Stout https://bienenzucht.at/ https://openhardware.cc/boards https://sailing-logbook.net/azores
https://translations.kde-friends.org/ https://velo-club-lyon.fr/ https://www.hospital-santjoan.es/ https://familyhistory.ie/census https://www.essexlive.co.uk/ https://scunthorpe-news.co.uk/ https://analysis-tools.dev/
https://mybetterlife.org/ https://therapistdirectory.com/ https://adobe-tutorials.com/ https://loansdale-school.uk/ https://www.alphabetgames.edu/ https://headlines.today/ https://railways-archive.net/slots-and-signals
""".split()


def test_ngrams_against_plain_ones(spark):
    for host, path, plain in (("ab.org", "/x/2024/é", "/x/0/é"), ("", "", "")):
        found = spark.range(1).select(ngrams(F.lit(host), F.lit(path))).first()[0]
        expected = [mark + text[at:at + n] for mark, text in (("h", f".{host}/"), ("p", plain)) for n in (3, 4, 5) for at in range(max(len(text) - n + 1, 1))]
        assert sorted(found) == sorted(set(expected))


def test_model_on_other_addresses(spark):
    assert not {row.url for row in labelled_urls(spark).collect()} & {*UNWANTED, *WANTED}
    urls = spark.createDataFrame([(url, blocked) for blocked, urls in ((1, UNWANTED), (0, WANTED)) for url in urls], "url string, blocked int")
    share = {r.blocked: r.share for r in judge_urls(urls, fit_url_model(labelled_urls(spark))).groupBy("blocked").agg(
        F.avg((F.col("judged.verdict") == "block").cast("int")).alias("share")).collect()}
    assert share[1] >= 0.8 and share[0] <= 0.05
