"""Synthetic training data for the default extraction model: common site layouts with placeholder text.

The markup ranges from semantic elements, through ``div``s with descriptive class names, to generic ``div``s,
so the model learns to use each signal without depending on any one of them.
"""

import random

_LEGAL_LINES = ("© 2020", "All rights reserved.", "Privacy policy")
# Maps each page section to its semantic tag, common class names and typical phrases.
_BOILERPLATE_SECTIONS = {
    "menu": (
        "nav",
        "nav navbar menu main-menu breadcrumbs site-navigation pagination",
        (),
    ),
    "header": (
        "header",
        "header masthead site-header topbar main-header",
        ("Log in", "Sign up"),
    ),
    "footer": ("footer", "footer site-footer entry-footer legal", _LEGAL_LINES),
    "sidebar": (
        "aside",
        "sidebar widget related popular-posts right-rail related-content",
        ("Read more",),
    ),
    "advert": (
        "div",
        "ad ads advert ad-slot sponsored promo banner ad-content",
        ("Advertisement", "Sponsored"),
    ),
    "notice": (
        "div",
        "cookie-notice consent alert modal notice popup-content",
        ("We use cookies.",),
    ),
    "form": (
        "form",
        "newsletter subscribe search login",
        ("Subscribe to our newsletter", "Sign up"),
    ),
    "share": ("div", "share social byline post-meta tags", ("Share this",)),
    "comments": (
        "section",
        "comments comment-list discussion replies post-comments",
        (),
    ),
    "teasers": ("section", "more latest related recommended", ()),
}
_CONTENT_NAMES = "content post entry-content article-body story main-content".split()
# Class names that look like boilerplate but are used on elements that wrap the whole article.
_WRAPPER_NAMES = "sidebar-right content-sidebar-wrap nav-closed header-fixed ads-enabled widget".split()
_OTHER_BLOCKS = "h2 h3 ul ol blockquote pre table figure section".split()
_MISLEADING_SUFFIXES = [
    " copyright.",
    " cookies.",
    " comment.",
    " subscribe.",
    " all rights reserved.",
]
_INSET_ATTRIBUTES = (
    "hidden",
    "class=ad",
    "class=sponsored",
    "class=comment",
    "class=cookie-notice",
)
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo an er in ol us".split()


def generate_synthetic_pages(
    num_pages: int = 800, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate ``num_pages`` labelled pages as ``(html, main_text)`` pairs."""
    rng = random.Random(seed)
    pages = (_SyntheticPage(rng) for _ in range(num_pages))
    return [(page.html, "\n".join(page.main)) for page in pages]


class _SyntheticPage:
    def __init__(self, rng: random.Random):
        self._rng, self.main = rng, []
        self._semantic, self._named = rng.choice(
            [(1, 1), (1, 1), (1, 0), (0, 1), (0, 1), (0.6, 0.6), (0, 0)]
        )
        top = self._some(0.65, "notice", "header", "menu", "advert", "form")
        middle = self._some(0.2, "menu", "sidebar", "advert") + self._misnamed(
            self._article()
        )
        middle += self._some(0.3, "advert", "comments") + self._some(0.15, "teasers")
        if rng.random() < 0.4:
            middle = self._wrap("main", ["main", "content", "container"], middle)
        bottom = (
            self._some(0.4, "sidebar", "form")
            + self._some(0.9, "footer")
            + self._some(0.15, "notice")
        )
        if rng.random() < 0.08:
            body = f"<table>{''.join(f'<tr><td>{cell}' for cell in (top, middle, bottom))}</table>"
        else:
            body = self._misnamed(top + middle + bottom)
        self.html = f"<html><body>{body if rng.random() < 0.6 else f'<div>{body}</div>'}</body></html>"
        if rng.random() < 0.05:
            self.main = []
            self.html = self._article(wrapped=False)

    def _words(self, min_words: int, max_words: int) -> str:
        num_words = round(min_words * (max_words / min_words) ** self._rng.random())
        return " ".join(
            "".join(self._rng.choices(_SYLLABLES, k=self._rng.randint(1, 4)))
            for _ in range(num_words)
        )

    def _sentences(self, min_words: int, max_words: int) -> str:
        return self._words(min_words, max_words).capitalize() + self._rng.choice(
            [".", ".", ".", "!", ""]
        )

    def _wrap(
        self,
        tag: str,
        class_names: list[str],
        inner_html: str,
        force_class_name: bool = False,
    ) -> str:
        tag = tag if tag == "form" or self._rng.random() < self._semantic else "div"
        use_class_name = force_class_name or self._rng.random() < self._named
        return f'<{tag} class="{self._rng.choice(class_names) if use_class_name else "box"}">{inner_html}</{tag}>'

    def _misnamed(self, inner_html: str) -> str:
        wrappers = [
            f"<form>{inner_html}</form>",
            *(f'<div class="{name}">{inner_html}</div>' for name in _WRAPPER_NAMES),
        ]
        return self._rng.choice(wrappers) if self._rng.random() < 0.1 else inner_html

    def _links(self) -> str:
        links = [
            f'<a href="/">{self._words(1, 6)}</a>'
            for _ in range(self._rng.randint(2, 6))
        ]
        return self._rng.choice(
            [f"<ul><li>{'<li>'.join(links)}</ul>", " | ".join(links)]
        )

    def _some(self, probability: float, *sections: str, inside: bool = False) -> str:
        return "".join(
            self._part(section, inside)
            for section in sections
            if self._rng.random() < probability
        )

    def _part(self, section: str, inside: bool) -> str:
        rng, (tag, class_names, phrases) = self._rng, _BOILERPLATE_SECTIONS[section]
        prose = f"{rng.choice(phrases) if phrases and rng.random() < 0.5 else ''} {self._sentences(2, 70)}"
        prose = rng.choice(
            [prose, f"<p>{prose}</p>", f"<p>{prose}</p><p>{self._sentences(5, 50)}</p>"]
        )
        if section == "menu":
            inner_html = self._links()
        elif section == "header":
            title_tag = rng.choice(["h1", "div", "div", "p"])
            inner_html = f"<{title_tag}>{self._words(1, 4)}</{title_tag}>" + rng.choice(
                ["", prose, self._links()]
            )
        elif section == "form":
            inner_html = f"{prose}<label>{self._words(1, 3)}</label><input><button>{self._words(1, 2)}</button>"
        elif section == "comments":
            inner_html = rng.choice(
                [
                    "<h2>Comments</h2>",
                    "<h3>3 comments</h3>",
                    "<h3>Leave a reply</h3>",
                    "",
                ]
            )
            for _ in range(rng.randint(1, 6)):
                author = rng.choice(
                    [
                        "",
                        f"<div>{self._words(1, 2)} says:</div>",
                        f"<b>{self._words(1, 2)}</b>",
                    ]
                )
                comment = f"{author}<p>{self._sentences(4, 150)}</p>"
                inner_html += self._wrap(
                    rng.choice(["article", "div"]), ["comment"], comment
                )
        elif section == "teasers":
            inner_html = f"<h2>{self._words(1, 3)}</h2>"
            for _ in range(rng.randint(1, 4)):
                teaser = f'<h3><a href="/">{self._words(2, 8)}</a></h3><p>{self._sentences(5, 40)}</p>'
                inner_html += self._wrap("article", ["card", "teaser"], teaser)
            if rng.random() < 0.4:
                return inner_html
        elif section == "footer" and rng.random() < 0.3:
            inner_html = f"{rng.choice(phrases)} {self._sentences(1, 8)}"
        elif section in ("sidebar", "footer", "share"):
            heading = rng.choice(["", f"<h3>{self._words(1, 3)}</h3>"])
            inner_html = heading + rng.choice(
                [prose, self._links(), prose + self._links()]
            )
        else:
            inner_html = prose
        if section == "notice" and rng.random() < 0.3:
            return rng.choice(
                [f"<div hidden>{inner_html}</div>", f"<dialog>{inner_html}</dialog>"]
            )
        if section in ("advert", "notice") and rng.random() < 0.25:
            return f'<p class="{rng.choice(class_names.split())}">{self._sentences(2, 40)}</p>'
        # Inside an article, only markup distinguishes boilerplate from the main text, so force a descriptive
        # class name unless a semantic tag is guaranteed.
        return self._wrap(
            tag,
            class_names.split(),
            inner_html,
            inside and (tag in ("div", "section") or self._semantic < 1),
        )

    def _kept(self, tag: str, text: str) -> str:
        self.main.append(text)
        first_word, space, rest = text.partition(" ")
        inner_html = (
            f'<a href="/">{first_word}</a>{space}{rest}'
            if self._rng.random() < 0.15
            else text
        )
        if tag == "pre" and self._rng.random() < 0.5:
            inner_html = f"{first_word}{space}<span class=comment>{rest}</span>"
        elif tag == "p" and self._rng.random() < 0.1:
            inner_html = f"{first_word}<span {self._rng.choice(_INSET_ATTRIBUTES)}>{self._sentences(1, 20)}</span>{space}{rest}"
        return f"<{tag}>{inner_html}</{tag}>"

    def _article(self, wrapped: bool = True) -> str:
        rng = self._rng
        header = (
            self._kept(rng.choice(["h1"] * 5 + ["h2"]), self._sentences(2, 14))
            if rng.random() < 0.9
            else ""
        )
        if header and rng.random() < 0.15:
            header = self._wrap(
                "header",
                ["entry-header"],
                header + self._some(0.5, "share", inside=True),
            )
        body = ""
        paragraph_tag = rng.choice(["p"] * 7 + ["div"])
        for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 8, 14]) or int(not header)):
            tag = rng.choice([paragraph_tag] * 14 + _OTHER_BLOCKS)
            if tag in ("h2", "h3"):
                body += self._kept(tag, self._words(1, 8))
            elif tag in ("ul", "ol", "table", "figure", "section"):
                item_tag = {"table": "td", "figure": "figcaption", "section": "p"}.get(
                    tag, "li"
                )
                items = "".join(
                    self._kept(item_tag, self._sentences(1, 30))
                    for _ in range(rng.randint(1, 4))
                )
                body += (
                    f"<{tag}>{f'<tr>{items}</tr>' if tag == 'table' else items}</{tag}>"
                )
            else:
                suffix = rng.choice([""] * 20 + _MISLEADING_SUFFIXES)
                body += self._kept(tag, self._sentences(1, 250) + suffix)
            body += self._some(
                0.03,
                "advert",
                "sidebar",
                "form",
                "share",
                "notice",
                "menu",
                inside=True,
            )
            body += self._some(0.05, "advert", inside=True)
        if rng.random() < 0.25:
            body = self._wrap("div", _CONTENT_NAMES, body)
        footer = f"<button>{self._words(1, 3)}</button>" if rng.random() < 0.08 else ""
        footer += self._some(0.12, "share", "footer", "comments", inside=True)
        inner_html = header + body + footer
        return (
            self._wrap(
                rng.choice(["article"] * 5 + ["main"]), _CONTENT_NAMES, inner_html
            )
            if wrapped
            else inner_html
        )
