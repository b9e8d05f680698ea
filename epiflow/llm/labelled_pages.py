"""Labelled pages for the main-text chain: made-up pages in the layouts that sites use.

``data-main`` marks the elements that hold main text.  Layouts are combined by
rule: how the article is wrapped, what stands around it, and what interrupts it.
"""

from __future__ import annotations

from random import Random

#: Elements around an article, and the article's own container.
WRAPPERS = ["<article>{}</article>", "<main><article>{}</article></main>", '<div class="post-content">{}</div>', "<main>{}</main>",
            '<div id="content"><div class="entry">{}</div></div>', '<div class="article-body">{}</div>', '<section class="story">{}</section>',
            '<div>{}</div>', '<article class="post"><div class="text">{}</div></article>', '<div id="main">{}</div>']

#: Blocks before, within and after it that are no main text; ``{}`` takes short text, ``[]`` a sentence.
BEFORE = ["<nav><ul><li><a href='/a'>{}</a></li><li><a href='/b'>{}</a></li><li><a href='/c'>{}</a></li></ul></nav>",
          "<header><a href='/'>{}</a><p>{}</p></header>", '<div class="menu"><a href="/">{}</a> <a href="/x">{}</a></div>',
          '<div class="ad">[]</div>', '<div class="cookie-notice"><p>[]</p></div>', '<div class="breadcrumbs"><a href="/">{}</a></div>',
          '<div class="banner notice">[]</div>', '<form class="search"><label>{}</label><button>{}</button></form>',
          '<header class="site-header"><h1>{}</h1></header>', '<div class="advert">[] []</div>']
WITHIN = ['<div class="ad">[]</div>', '<aside><p>[]</p></aside>', '<div class="advertisement"><p>[] []</p></div>',
          '<div class="share"><a href="/s">{}</a></div>', '<form><p>[]</p><button>{}</button></form>', '<div class="related"><a href="/r">{}</a></div>',
          '<aside class="notice">[]</aside>', '<div class="sponsored promo"><p>[]</p></div>', '<div class="newsletter"><p>[]</p></div>']
AFTER = ['<section class="comments"><h2>{}</h2><p>[] []</p><p>[]</p></section>', '<div id="comments"><div class="comment"><p>[]</p></div><div class="comment"><p>[] []</p></div></div>',
         "<aside><h3>{}</h3><p>[]</p><ul><li><a href='/m'>{}</a></li></ul></aside>", '<div class="sidebar"><h3>{}</h3><p>[] []</p></div>',
         '<div class="related"><h3>{}</h3><ul><li><a href="/n">{}</a></li><li><a href="/o">{}</a></li></ul></div>',
         '<ol class="commentlist"><li><p>[]</p></li><li><p>[] []</p></li></ol>', '<form class="subscribe"><p>[]</p><button>{}</button></form>']
LAST = ["<footer>&copy; {} &middot; []</footer>", "<footer><p>[]</p><p>&copy; {}</p></footer>", '<div class="footer"><p>&copy; {}</p></div>',
        '<div id="footer"><a href="/i">{}</a> []</div>', ""]

WORDS = """river stone morning people found little water under house children walked across field evening began letter
market old bridge several years work small garden winter light road heard music table before another summer village""".split()


def labelled_pages(count: int = 240, seed: int = 7) -> list[str]:
    """The labelled pages, the same for the same arguments."""
    random = Random(seed)

    def words(low, high):
        return " ".join(random.choice(WORDS) for _ in range(random.randint(low, high))).capitalize()

    def filled(layout):
        while "{}" in layout:
            layout = layout.replace("{}", words(1, 3), 1)
        while "[]" in layout:
            layout = layout.replace("[]", words(3, 25) + random.choice(("", ".", ".", "!")), 1)
        return layout

    def paragraph():
        kind = random.random()
        text = ". ".join(words(1, 18) for _ in range(random.choice((1, 1, 2, 4, 7)))) + random.choice((".", ".", ".", "", " ###"))
        if kind < 0.06:
            return f"<ul data-main><li>{text}</li><li>{words(2, 9)}</li></ul>"
        if kind < 0.12:
            return f"<blockquote data-main><p>{text}</p></blockquote>"
        if kind < 0.18:
            return f"<h2 data-main>{words(1, 6)}</h2>"
        if kind < 0.24:
            return f'<p data-main>{text} <a href="/w">{words(1, 4)}</a> {words(3, 9)}.</p>'
        return f"<p data-main>{text}</p>"

    pages = []
    for _ in range(count):
        inner = [f"<h1 data-main>{words(1, 9)}</h1>"] if random.random() < 0.8 else []
        for _ in range(random.choice((1, 2, 3, 5, 8))):
            inner.append(paragraph())
            if random.random() < 0.15:
                inner.append(filled(random.choice(WITHIN)))
        if random.random() < 0.2:
            inner.append(filled(random.choice(AFTER)))
        around = [filled(x) for x in random.sample(BEFORE, random.randint(0, 3))]
        around.append(random.choice(WRAPPERS).format("".join(inner)))
        around += [filled(x) for x in random.sample(AFTER, random.randint(0, 2))] + [filled(random.choice(LAST))]
        pages.append(f"<html><head><title>{words(2, 6)}</title></head><body>{''.join(around)}</body></html>")
    return pages
