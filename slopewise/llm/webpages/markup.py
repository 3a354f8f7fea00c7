"""HTML tags that define a page's text structure, and keywords that identify page regions."""

# Elements whose content is never rendered as text.
NON_CONTENT_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "template",
    "iframe",
    "svg",
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements that start a new block of text.
BLOCK_TAGS = (
    "html",
    "body",
    "main",
    "article",
    "section",
    "div",
    "center",
    "header",
    "footer",
    "nav",
    "aside",
    "menu",
    "dialog",
    "details",
    "summary",
    "address",
    "form",
    "fieldset",
    "legend",
    "label",
    "button",
    "select",
    "option",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "p",
    "pre",
    "blockquote",
    "figure",
    "figcaption",
    "ul",
    "ol",
    "li",
    "dl",
    "dt",
    "dd",
    "table",
    "caption",
    "tr",
    "th",
    "td",
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}

# Keywords commonly found in the class, id or role attribute of each region type.
REGION_WORDS = {
    "article": ("article", "post", "entry", "story", "prose", "articlebody"),
    "content": ("content", "main", "primary", "text", "body"),
    "menu": (
        "nav",
        "navbar",
        "navigation",
        "menu",
        "breadcrumb",
        "crumb",
        "pagination",
        "pager",
    ),
    "header": ("header", "masthead", "topbar", "top", "head", "logo", "brand"),
    "footer": (
        "footer",
        "foot",
        "bottom",
        "copyright",
        "legal",
        "contentinfo",
        "colophon",
    ),
    "sidebar": (
        "sidebar",
        "side",
        "aside",
        "widget",
        "rail",
        "secondary",
        "complementary",
    ),
    "related": (
        "related",
        "recommended",
        "popular",
        "trending",
        "teaser",
        "share",
        "social",
        "more",
    ),
    "notice": (
        "cookie",
        "consent",
        "gdpr",
        "notice",
        "alert",
        "popup",
        "modal",
        "dialog",
        "overlay",
    ),
    "advert": (
        "ad",
        "advert",
        "advertisement",
        "sponsor",
        "sponsored",
        "promo",
        "banner",
    ),
    "form": ("form", "newsletter", "subscribe", "signup", "login", "search"),
    "comments": (
        "comment",
        "reply",
        "replies",
        "discussion",
        "respond",
        "response",
        "feedback",
    ),
}
# Region type implied by each semantic tag.
REGION_TAGS = {
    "article": "article",
    "main": "content",
    "nav": "menu",
    "header": "header",
    "footer": "footer",
    "aside": "sidebar",
    "dialog": "notice",
    "form": "form",
}
