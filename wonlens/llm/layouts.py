"""Page layouts with known article text, composed at random to train the block labeller."""

from __future__ import annotations

from random import Random

SYLLABLES = "an the er ti on es re nd in at ou ing ha to en ed is it or st ar te se hi as lo ma ro ve de".split()
# Around the article: usual markup of each region, as (element, class names it may have), and words that it often holds.
REGIONS = {
    "menu": ([("nav", ""), ("ul", "menu nav"), ("div", "navbar navigation topnav menu"), ("header", "")], "home about contact news login search products help"),
    "header": ([("header", "site masthead"), ("div", "header banner logo top")], "welcome official site magazine daily"),
    "notice": ([("div", "cookie consent notice alert gdpr popup modal"), ("section", "notice banner"), ("aside", "notice")], "cookies accept privacy policy we use settings agree"),
    "advert": ([("div", "ad ads advert advertisement sponsored promo banner"), ("aside", "ad"), ("section", "sponsored")], "sponsored buy now offer sale free discount"),
    "sidebar": ([("aside", ""), ("div", "sidebar side widget related trending"), ("section", "related recommended more")], "related popular read more trending recent posts"),
    "form": ([("form", ""), ("form", "search newsletter login subscribe"), ("div", "newsletter subscribe signup")], "email subscribe sign up name password send"),
    "comments": ([("div", "comments comment replies discussion disqus"), ("section", "comments responses"), ("ol", "commentlist")], "reply says comment ago like report"),
    "share": ([("div", "share social breadcrumb tags toolbar"), ("ul", "share social breadcrumbs")], "share tweet print facebook tags"),
    "footer": ([("footer", ""), ("div", "footer copyright bottom legal"), ("footer", "site")], "© copyright all rights reserved terms imprint privacy"),
}
BEFORE, AFTER = ("menu", "header", "notice", "advert", "share", "form"), ("share", "comments", "sidebar", "advert", "form", "notice", "footer", "menu")
ARTICLES = [("article", ""), ("article", "post entry"), ("main", ""), ("div", "content article post entry story body text main"), ("section", "article content story"), ("div", "")]


class Composer:
    """Makes pages as (html, whether each block belongs to the article)."""

    def __init__(self, seed: int = 0):
        self.random = Random(seed)
        self.out: list[str] = []
        self.main: list[bool] = []

    def words(self, least: int, most: int, phrases: str = "") -> str:
        r = self.random
        known = phrases.split()
        made = [r.choice(known) if known and r.random() < 0.4 else "".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(r.randint(least, most))]
        mark = r.choice(("", "", "", "", "&&&", "***", "!!", " |"))
        return ((mark + " ").join(made).capitalize() + r.choice((".", ".", "", mark))).replace("&", "&amp;").replace("©", "&copy;")

    def block(self, tag: str, text: str, main: bool) -> None:
        self.out.append(f"<{tag}>{text}</{tag.split()[0]}>")
        self.main.append(main)

    def opening(self, choices: list[tuple[str, str]]) -> tuple[str, str]:
        tag, names = self.random.choice(choices)
        chosen = self.random.sample(names.split(), min(len(names.split()), self.random.randint(1, 2))) if names else []
        return f"<{tag}" + (f' class="{" ".join(chosen)}">' if chosen else ">"), f"</{tag}>"

    def region(self, kind: str) -> None:
        r = self.random
        choices, phrases = REGIONS[kind]
        start, end = self.opening(choices)
        self.out.append(start)
        if kind in ("menu", "share", "sidebar") and r.random() < 0.8:
            for _ in range(r.randint(2, 9)):
                self.block("li", f'<a href="/x">{self.words(1, 3 if kind != "sidebar" else 10, phrases)}</a>', False)
        elif r.random() < 0.4:
            self.out.append(self.words(2, 25, phrases))
            self.main.append(False)
        else:
            for _ in range(r.randint(1, 6 if kind == "comments" else 3)):
                self.block(r.choice(("p", "div", "span", "h3") if kind == "form" else ("p", "div", "h3")), self.words(1, 30, phrases), False)
                if self.out[-1].startswith("<span"):
                    self.out.append("<br><hr>")
        self.out.append(end)

    def article(self) -> None:
        r = self.random
        start, end = self.opening(ARTICLES)
        self.out.append(start)
        if r.random() < 0.85:
            self.block("h1", self.words(1, 12), True)
        short = r.random() < 0.25
        for _ in range(r.choice((0, 1, 2, 5, 10, 25))):
            kind = r.random()
            if kind < 0.8:
                self.block("p", self.words(1, 4 if short else 90), True)
            elif kind < 0.88:
                self.block(r.choice(("h2", "h3", "blockquote", "pre")), self.words(1, 10), True)
            elif kind < 0.95:
                self.out.append("<ul>")
                for _ in range(r.randint(1, 5)):
                    self.block("li", self.words(1, 15), True)
                self.out.append("</ul>")
            else:
                self.region(r.choice(("advert", "share", "sidebar")))
        self.out.append(end)

    def page(self) -> tuple[str, list[bool]]:
        r = self.random
        self.out, self.main = ["<html><body>"], []
        outer = r.random() < 0.3
        self.out.append('<div class="page wrapper">' if outer else "")
        for kind in r.sample(BEFORE, r.randint(0, 4)):
            self.region(kind)
        self.article()
        for kind in r.sample(AFTER, r.randint(0, 4)):
            self.region(kind)
        if r.random() < 0.6:
            self.region("footer")
        self.out.append("</div></body></html>" if outer else "</body></html>")
        return "".join(self.out), self.main
