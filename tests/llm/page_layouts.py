"""Hand-written HTML page templates, filled with synthetic text of random length."""

from random import Random

from residua.llm import filler

LAYOUTS = {
    "split by an advert": "{menu}<div>{title}{first}</div>{advert}<div>{rest}</div>{foot}",
    "split inside a wrapper": "{menu}<div><div>{title}{first}</div>{advert}<div>{rest}</div></div>{foot}",
    "advert between paragraphs": "{menu}<div>{title}{first}{advert}{rest}</div>{foot}",
    "unmarked comments": "{menu}<div>{title}{first}{rest}</div><div><h3>Comments</h3>{comments}</div>{foot}",
    "unmarked comments after an article": "{menu}<article>{title}{first}{rest}</article><div>{comments}</div>{foot}",
    "comments inside the article": "<article>{title}{first}{rest}<div id=comments>{comments}</div></article>{foot}",
    "unmarked teasers": "{menu}<div><div>{title}{first}{rest}</div><div>{teasers}</div></div>{foot}",
    "unmarked notice": "<div><p>{other}</p></div>{menu}<div>{title}{first}{rest}</div>{foot}",
    "prose after an article": "{menu}<article>{title}{first}{rest}</article>{advert}<div><p>{other}</p></div>",
    "title apart from the body": "{menu}<div><div>{title}</div><div><div>{first}{rest}</div></div></div>{foot}",
    "sections": "<nav>{menu}</nav><main>{title}<section>{first}</section><section>{rest}</section></main>{foot}",
    "table": "<table><tr><td>{menu}<td>{title}{first}{rest}<td>{teasers}</table>{foot}",
    "paywall class": "<article>{title}<div class='article-body paywall'>{first}{rest}</div></article>",
    "category class": "{title}<article class='post hentry category-social'>{first}{rest}</article>",
    "sidebar wrapper": "{title}<div class=content-sidebar-wrap><article>{first}{rest}</article></div>",
    "wrapped paragraphs": "{menu}<div>{title}{wrapped}</div>{foot}",
    "discussion section": "<article>{title}{first}<section id=discussion><h2>{heading}</h2>{rest}</section></article>",
    "search section": "<article>{title}{first}<section id=binary-search><h2>{heading}</h2>{rest}</section></article>",
    "side heading": "{menu}<article>{title}{first}<h2 id=side-effects>{heading}</h2>{rest}</article>{foot}",
    "inline advert": "<article>{title}{first}<p>{start} <span class=advert>{other}</span> {end}</p>{rest}</article>",
}

# Holdout set: neither the features nor the generated pages are tuned on these. Write new ones if that ever changes.
UNSEEN_LAYOUTS = {
    "blog theme": (
        "<div id=page class='site has-right-sidebar'><header id=masthead><p class=site-description>{other}</p>"
        "<nav>{menu}</nav></header><div id=primary><article class='post-7 type-post tag-cookies category-legal'>"
        "<header class=entry-header>{title}</header><div class=entry-content>{first}{rest}</div></article>"
        "<div id=comments class=comments-area>{comments}</div></div>"
        "<div id=secondary class=widget-area>{teasers}</div><footer>{foot}</footer></div>"
    ),
    "manual": (
        "<div class=nav-side>{menu}</div><section class=nav-content-wrap><div role=main><section id=login-flow>"
        "{title}{first}<section id=request-header><h2>{heading}</h2>{rest}</section></section></div></section>{foot}"
    ),
    "encyclopedia": (
        "<div id=content>{title}<div id=bodyContent>{first}<div id=toc>{menu}</div>"
        "<h2><span class=headline id=Social_life>{heading}</span></h2>{rest}</div></div>"
        "<div id=panel-navigation>{menu}</div><div id=footer>{foot}</div>"
    ),
    "newspaper": (
        "<div class=consent-layer><p>{other}</p><button>OK</button></div>{menu}<main><div class=hero>{title}</div>"
        "<section class='story-body subscription-required'><div class=column>{first}</div>{advert}"
        "<div class=column>{rest}</div></section><section class=more-stories>{teasers}</section></main>{foot}"
    ),
    "utility classes": (
        "<div class='flex h-8'>{menu}</div><div class='grid mx-auto'><div class='col-8 px-4'>{title}{wrapped}</div>"
        "<div class='col-4 px-4'>{teasers}</div></div><div class='py-8 text-sm'>{foot}</div>"
    ),
    "page builder": (
        "<header>{menu}</header><div class=builder><div class='builder-widget builder-widget-heading'>{title}</div>"
        "<div class='builder-widget builder-widget-text'>{first}</div>"
        "<div class='builder-widget builder-widget-text'>{rest}</div></div><footer>{foot}</footer>"
    ),
    "journal": (
        "<nav>{menu}</nav><article>{title}<div id=abstract>{first}</div><div id=results-and-discussion>"
        "<h2>{heading}</h2>{rest}</div><aside><p>{other}</p></aside></article><footer>{foot}</footer>"
    ),
    "letter archive": (
        "{menu}<article class='newsletter-post post'><div class=post-header>{title}</div><div class=markup>{first}"
        "<div class=subscribe-widget><p>{other}</p><input></div>{rest}</div></article>"
        "<div id=discussion>{comments}</div>{foot}"
    ),
    "highlighted words": (
        "{menu}<div id=main>{title}{first}<p>{start} <mark class=search-hit>{end}</mark></p>{rest}"
        "<div class=share-buttons>{menu}</div></div><div class=right-rail>{advert}{teasers}</div>"
    ),
    "old table": (
        "<center><table><tr><td colspan=2 class=banner>{other}<tr><td class=menu>{menu}<td><font>{title}{first}"
        "<h3>{heading}</h3>{rest}</font></table>{foot}</center>"
    ),
}


def render_layout(layout: str, seed: int) -> tuple[str, str]:
    """Render the named layout and return its HTML and expected main text."""
    rng = Random(seed)
    template = (LAYOUTS | UNSEEN_LAYOUTS)[layout]

    def generate_paragraphs(max_paragraphs: int) -> list[str]:
        return [
            filler.generate_sentences(rng, 1, 6)
            for _ in range(rng.randint(1, max_paragraphs))
        ]

    def generate_link(max_words: int) -> str:
        return f"<a href=/>{filler.words(rng, 1, max_words)}</a>"

    title = filler.words(rng, 3, 8)
    first = generate_paragraphs(6)
    rest = generate_paragraphs(6)
    html = template.format(
        title=f"<h1>{title}</h1>",
        first="".join(f"<p>{text}</p>" for text in first),
        rest="".join(f"<p>{text}</p>" for text in rest),
        other=generate_paragraphs(1)[0],
        menu=f"<div>{' '.join(generate_link(2) for _ in range(5))}</div>",
        advert=f"<div class=advert>{generate_paragraphs(1)[0]}</div>",
        comments="".join(
            f"<div><b>{filler.words(rng, 1, 2)}</b><p>{text}</p></div>"
            for text in generate_paragraphs(8)
        ),
        teasers="".join(
            f"<div>{generate_link(6)}<p>{filler.generate_sentences(rng, 1, 2)}</p></div>"
            for _ in range(3)
        ),
        foot=f"<div>&copy; {filler.words(rng, 2, 8)} {generate_link(1)}</div>",
        wrapped="".join(
            f"<div><div><p>{text}</p></div></div>" for text in first + rest
        ),
        heading=(heading := filler.words(rng, 1, 4)),
        start=(start := filler.generate_sentences(rng, 1, 3)[: rng.choice([None, -1])]),
        end=(end := filler.words(rng, 2, 6)),
    )
    middle = [heading] * ("{heading}" in template) + [f"{start} {end}"] * (
        "{start}" in template
    )
    return html, "\n\n".join([title, *first, *middle, *rest])
