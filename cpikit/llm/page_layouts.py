"""Invented web pages of many layouts, with each block's label, to train the block labeller.

Real pages carry no labels.  These are put together at random from the usual parts
of a site, under the usual element, class and id names, around invented prose.
"""

from __future__ import annotations

import random

from cpikit.llm.page_blocks import LABEL

#: Names that sites give to the element around the main text.
MAIN = ["content", "main-content", "post", "post-content", "entry-content", "article-body", "story", "text", "body-text", "page-content", "article"]
#: Parts around or inside the main text: elements, names, and phrases that they tend to hold.
EXTRAS = [
    (["nav", "div", "ul"], ["nav", "menu", "navbar", "breadcrumb", "breadcrumbs", "main-menu", "navigation", "topnav", "toc", "pagination"], ["home", "about us", "contact", "next page", "products"], "links"),
    (["header", "div"], ["header", "site-header", "masthead", "top", "banner", "logo", "topbar"], ["welcome to our site", "search", "log in"], "any"),
    (["footer", "div"], ["footer", "site-footer", "copyright", "bottom", "colophon", "legal"], ["© all rights reserved", "privacy policy", "terms of use", "contact us"], "any"),
    (["aside", "div", "section"], ["sidebar", "widget", "related", "related-posts", "popular", "recommended", "side", "more-stories", "tags", "categories"], ["related articles", "most read", "you may also like"], "any"),
    (["div", "aside", "ins"], ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "promotion", "banner-ad", "adsense"], ["advertisement", "sponsored", "buy now"], "prose"),
    (["div", "section"], ["cookie", "cookie-notice", "cookie-banner", "consent", "notice", "alert", "gdpr", "popup", "modal", "overlay"], ["we use cookies", "accept all", "your browser is out of date"], "any"),
    (["form", "div"], ["form", "newsletter", "subscribe", "signup", "search-form", "login", "contact-form"], ["subscribe to our newsletter", "your email address", "password"], "any"),
    (["div", "section", "ol"], ["comments", "comment-list", "comment", "comment-body", "responses", "disqus", "replies", "discussion"], ["reply", "comments", "says", "posted by"], "prose"),
    (["div", "ul"], ["share", "social", "sharing", "social-links", "follow", "buttons"], ["share on", "tweet", "follow us"], "links"),
]


class Layouts:
    """Draws pages; the same seed draws the same pages."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        r = self.random
        word = lambda: "".join(r.choice(["th", "on", "er", "an", "re", "ti", "es", "o", "a", "li", "ge", "ué", "sch"]) for _ in range(r.randint(1, 4)))
        return " ".join(word() for _ in range(r.randint(low, high)))

    def prose(self) -> str:
        return " ".join(self.words(1, 14).capitalize() + "." for _ in range(self.random.choice([1, 1, 2, 3, 6])))

    def extra(self, inside: bool = False) -> str:
        r = self.random
        elements, names, phrases, kind = r.choice(EXTRAS[3:] if inside else EXTRAS)
        element, name = r.choice(elements), r.choice(names)
        plain = element in ("nav", "header", "footer", "aside", "form") and r.random() < 0.5
        phrase = lambda: r.choice(phrases) if r.random() < 0.4 else self.prose() if kind != "links" and r.random() < 0.6 else self.words(1, 3)
        if kind == "links" or kind == "any" and r.random() < 0.3:
            inner = "".join(f"<li><a href=/x>{phrase()}</a></li>" for _ in range(r.randint(2, 7)))
            inner = inner if element in ("ul", "ol") else f"<ul>{inner}</ul>"
        else:
            wrap = r.choice(["{}", "<p>{}</p>", "<div>{}</div>", "<h3>{}</h3>"])
            inner = "".join(wrap.format(phrase()) for _ in range(r.randint(1, 4)))
        attribute = "" if plain else f' {r.choice(["class", "id"])}="{name}"'
        return f"<{element}{attribute} {LABEL}=no>{inner}</{element}>"

    def main(self) -> str:
        r = self.random
        parts = [f"<{r.choice(['h1', 'h1', 'h2'])}>{self.words(1, 9)}</h1>"] if r.random() < 0.85 else []
        for _ in range(r.choice([1, 2, 3, 5, 8, 14])):
            kind = r.random()
            if kind < 0.75:
                parts.append(f"<p>{self.prose()}</p>")
            elif kind < 0.82:
                parts.append(f"<h2>{self.words(1, 6)}</h2>")
            elif kind < 0.88:
                parts.append("<ul>" + "".join(f"<li>{self.words(1, 12)}</li>" for _ in range(3)) + "</ul>")
            elif kind < 0.92:
                parts.append(f"<blockquote><p>{self.prose()}</p></blockquote>")
            elif kind < 0.95:
                parts.append("<table>" + f"<tr><td>{self.words(1, 3)}</td><td>{self.words(1, 3)}</td></tr>" * 2 + "</table>")
            else:
                parts.append(self.extra(inside=True))
        element = r.choice(["article", "article", "main", "div", "section", "td"])
        attribute = f' {r.choice(["class", "id"])}="{r.choice(MAIN)}"' if element in ("div", "section", "td") and r.random() < 0.9 or r.random() < 0.3 else ""
        return f"<{element}{attribute} {LABEL}=yes>{''.join(parts)}</{element}>"

    def page(self) -> str:
        r = self.random
        before = "".join(self.extra() for _ in range(r.randint(0, 4)))
        after = "".join(self.extra() for _ in range(r.randint(0, 4)))
        wrap = r.choice(["{}", "{}", '<div class="wrapper">{}</div>', '<div id="page"><div class="container">{}</div></div>'])
        return f"<html><body>{wrap.format(before + self.main() + after)}</body></html>"
