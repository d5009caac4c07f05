"""Plain text and facts from HTML, tolerant of broken markup.

Every pattern reads on from where its last match ended, so the time for a page grows with
its length alone, also when its tags are never closed.
"""

from __future__ import annotations

import html
import re

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAK = re.compile(r"<(?:/?(?:p|div|li|ul|ol|tr|table|h[1-6]|article|section|header|footer|nav|blockquote|pre)|br)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-z!?][^>]*>", re.I)
_SPACES = re.compile(r"[ \t\r\f\v]+")
_LINES = re.compile(r" ?\n\s*")
_TITLE, _TITLE_END = re.compile(r"<title\b[^>]*", re.I), re.compile("</title", re.I)
_HTML, _LANGUAGE = re.compile(r"<html\b[^>]*", re.I), re.compile(r"\blang\s*=\s*[\"']?([A-Za-z-]+)", re.I)
_ANCHOR, _HREF = re.compile(r"<a\b[^>]*", re.I), re.compile(r"\bhref\s*=\s*", re.I)
_VALUE = re.compile(r"\"([^\"]*)\"|'([^']*)'|([^\s>]+)")


def page_text(markup: str) -> str:
    """Visible text, a line per block; without scripts, styles, comments and the title."""
    text = _HIDDEN.sub(" ", markup)
    closed = text.rfind(">") + 1  # no tag ends after it
    text = _TAG.sub("", _BREAK.sub("\n", text[:closed])) + text[closed:]
    return _LINES.sub("\n", _SPACES.sub(" ", html.unescape(text))).strip()


def page_title(markup: str) -> str:
    start = _TITLE.search(markup)
    end = start and _TITLE_END.search(markup, start.end())
    return " ".join(html.unescape(markup[start.end() + 1 : end.start()]).split()) if end else ""


def declared_language(markup: str) -> str | None:
    """The language that the html tag declares, as written."""
    for tag in _HTML.finditer(markup):
        if found := _LANGUAGE.search(tag[0]):
            return found[1]
    return None


def page_links(markup: str) -> list[str]:
    """Link targets in order, each once."""
    attributes = ((tag.start(), _HREF.search(tag[0])) for tag in _ANCHOR.finditer(markup))
    values = (_VALUE.match(markup, start + found.end()) for start, found in attributes if found)
    return list(dict.fromkeys(html.unescape(v[1] or v[2] or v[3] or "") for v in values if v))
