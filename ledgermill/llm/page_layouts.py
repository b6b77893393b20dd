"""Synthetic labelled pages in common web layouts, always included in content model training.

Pages are generated from templates with placeholder text, since the model only uses structure and
text lengths. They are needed because crawled data has no labels for pages without semantic markup.
"""

import random

from ledgermill.llm.page_features import LABEL_ATTRIBUTE

_YES = f' {LABEL_ATTRIBUTE}="yes"'
_NO = f' {LABEL_ATTRIBUTE}="no"'
_STYLES = ("semantic", "named", "anonymous")


def generate_layout_examples(count: int = 240) -> list[str]:
    """Generate `count` labelled pages deterministically."""
    return [_PageGenerator(seed).page() for seed in range(count)]


class _PageGenerator(random.Random):
    """Generates one page whose sections use semantic tags, descriptive class names, or neither."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self.style = _STYLES[seed % len(_STYLES)]

    def page(self) -> str:
        main_column = self.some(self.menu, self.advert) + self.article()
        main_column += self.some(self.advert, self.teasers, self.form, self.comments)
        if self.random() < 0.5:
            main_column = self.part("main", "main", main_column)
        columns = self.sample([main_column, self.some(self.sidebar)], 2)
        if self.random() < 0.2:
            columns = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in columns),
                "</tr></table>",
            ]
        body = self.some(self.notice, self.masthead, self.menu) + "".join(columns)
        body += self.some(self.footer, self.notice)
        wrappers = [
            "<div>{}</div>",
            "<form>{}</form>",
            '<div class="sidebar-layout">{}</div>',
        ]
        return self.choice(["{}", "{}", *wrappers]).format(body)

    def article(self) -> str:
        if self.random() < 0.04 and self.style != "anonymous":
            return f"<div{_NO}></div>"
        builders = [self.paragraph] * 8 + [
            self.subheading,
            self.listing,
            self.table,
            self.quotation,
        ]
        blocks = [
            self.choice(builders)() for _ in range(self.choice([0, 0, 1, 3, 5, 8]))
        ]
        blocks.append(
            f"<p>{self.words(40 if self.style == 'anonymous' else 1, 120)}</p>"
        )
        noise_builders = [self.menu, self.form]
        if self.style != "anonymous":
            noise_builders += [
                self.advert,
                self.notice,
                self.sidebar,
                self.comments,
                self.footer,
            ]
        blocks += [
            build(_NO)
            for build in self.sample(noise_builders, self.choice([0, 0, 1, 2]))
        ]
        self.shuffle(blocks)
        half = len(blocks) // 2
        template = self.choice(
            ["{}{}", "{}{}", "<div>{}{}</div>", "<div>{}</div><div>{}</div>"]
        )
        body = template.format("".join(blocks[:half]), "".join(blocks[half:]))
        if self.random() < 0.2 and self.style != "anonymous":
            wrapper = self.choice(
                ["{}", "{}", "<div>{}</div>", "<div><div>{}</div></div>"]
            )
            title = wrapper.format(f"<h1{_YES}>{self.words(2, 12)}</h1>")
            return title + self.part("article", "post", body, _YES)
        return self.part("article", "post", self.headline() + body, _YES)

    def headline(self) -> str:
        headline = self.choice(["<h1>{}</h1>"] * 6 + ["<h2>{}</h2>", ""]).format(
            self.words(1, 12)
        )
        if self.style == "anonymous" or not headline or self.random() < 0.7:
            return headline
        byline = f'<p class="byline"{_NO}>{self.words(2, 8)}</p>'
        return self.part("header", "post-header", headline + byline)

    def paragraph(self) -> str:
        if self.random() < 0.3:
            return f"<p>{self.words(3, 50)} {self.link()} {self.words(2, 30)}</p>"
        return self.choice(["<p>{}</p>"] * 8 + ["{}<br><br>"]).format(
            self.words(1, 120)
        )

    def subheading(self) -> str:
        return f"<h2>{self.words(1, 8)}</h2>"

    def listing(self) -> str:
        return f"<ul>{''.join(f'<li>{self.words(1, 20)}' for _ in range(self.randint(1, 3)))}</ul>"

    def table(self) -> str:
        return f"<table><tr><td>{self.words(1, 3)}<td>{self.words(1, 12)}</table>"

    def quotation(self) -> str:
        templates = [
            "<blockquote><p>{}</p></blockquote>",
            "<pre>{}</pre>",
            "<div>{}</div>",
        ]
        return self.choice(templates).format(self.words(3, 60))

    def menu(self, label: str = "") -> str:
        links = [self.link() for _ in range(self.randint(1, 3))]
        layouts = [" | ".join(links), f"<ul><li>{'<li>'.join(links)}</ul>"]
        if self.random() < 0.2:
            return f"<ul{label}><li>{'<li>'.join(links)}</ul>"
        return self.part("nav", "menu", self.choice(layouts), label)

    def masthead(self) -> str:
        name = self.choice(["<h1>{}</h1>", "<div>{}</div>", "<div>{}</div>"]).format(
            self.link()
        )
        return self.part("header", "header", f"{name}<p>{self.words(2, 10)}</p>")

    def footer(self, label: str = "") -> str:
        line = self.choice(["© {}", "<p>© {}</p>", "<p>{}</p>"]).format(
            self.words(2, 30)
        )
        return self.part("footer", "footer", line + self.some(self.link), label)

    def sidebar(self, label: str = "") -> str:
        blurb = f"<p>{self.words(5, 25 if self.style == 'anonymous' else 200)}</p>"
        inner = self.subheading() + blurb + self.some(self.menu)
        return self.part("aside", "sidebar", inner, label)

    def notice(self, label: str = "") -> str:
        template = self.choice(["{} cookies <button>OK</button>", "<p>{}</p>"])
        text = template.format(self.words(5, 30))
        return self.part("", "notice", text, label)

    def advert(self, label: str = "") -> str:
        return self.part("", "ad", self.words(2, 25) + self.some(self.link), label)

    def form(self, label: str = "") -> str:
        return f"<form{label}><p>{self.words(2, 25)}</p><input><button>Send</button></form>"

    def teasers(self) -> str:
        teaser = self.part(
            "article", "item", f"<h3>{self.link()}</h3><p>{self.words(5, 20)}</p>"
        )
        return self.part("section", "related", teaser * self.randint(1, 2))

    def comments(self, label: str = "") -> str:
        max_words = 40 if self.style == "anonymous" else 300
        posts = [
            f"<b>{self.words(1, 2)}</b><p>{self.words(5, max_words)}</p>"
            for _ in range(3)
        ]
        selected_posts = posts[self.randrange(3) :]
        thread = "".join(
            self.part("article", "comment", post) for post in selected_posts
        )
        return self.part("", "comments", self.some(self.subheading) + thread, label)

    def part(self, tag: str, css_class: str, inner: str, label: str = "") -> str:
        if self.style == "semantic" and tag:
            return f"<{tag}{label}>{inner}</{tag}>"
        return f'<div class="{"c" if self.style == "anonymous" else css_class}"{label}>{inner}</div>'

    def some(self, *builders) -> str:
        return "".join(build() for build in builders if self.random() < 0.5)

    def link(self) -> str:
        return f'<a href="/">{self.words(1, 6)}</a>'

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            ["lorem"] * round(min_words * (max_words / min_words) ** self.random())
        )
