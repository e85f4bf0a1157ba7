"""Extract script elements using regular expressions that follow the HTML standard's tokenizer.

Possessive quantifiers let a page of any size be scanned in a single pass, without recursion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract

from dishworth.functions.paths import literal_pattern

_SPACE = r" \t\n\f\r"
_NAME_END = rf"(?=[{_SPACE}/>])"
_NAME = rf"[^{_SPACE}/>][^{_SPACE}/>=]*+"
_EQUALS = rf"[{_SPACE}]*+=[{_SPACE}]*+"
_VALUE = rf"""(?:"[^"]*+"?+|'[^']*+'?+|[^{_SPACE}>]*+)"""
_ATTRIBUTE = rf"[{_SPACE}/]*+{_NAME}(?:{_EQUALS}{_VALUE})?+"
_TAG_REST = rf"(?:{_ATTRIBUTE})*+[{_SPACE}/]*+>?+"
_ID = rf"[{_SPACE}/]*+(?i:id)(?=[{_SPACE}/>=])"

_COMMENT = r"<!--(?:-?>|(?:[^-]++|-(?!-!?>))*+(?:--!?>)?+)"
_DECLARATION = r"<(?:[!?]|/(?![A-Za-z]))[^>]*+>?+"
_TAG = rf"</?[A-Za-z][^{_SPACE}/>]*+{_TAG_REST}"

# Raw text and RCDATA elements: tags inside them are treated as text, not parsed as elements.
_TEXT_ELEMENTS = ("style", "textarea", "title", "xmp", "iframe", "noembed", "noframes")
_TEXT_ELEMENT = (
    rf"(?i:<(?<element>{'|'.join(_TEXT_ELEMENTS)}){_NAME_END}{_TAG_REST}"
    rf"(?:[^<]++|<(?!/\k<element>{_NAME_END}))*+)"
)

_SCRIPT_START = rf"<(?i:script){_NAME_END}"
_SCRIPT_END = rf"</(?i:script){_NAME_END}"
# Within `<!--` in a script, `<script>` enters the double-escaped state, where `</script>` doesn't
# close the element.
_NESTED_SCRIPT = (
    rf"{_SCRIPT_START}(?:[^<-]++|(?!-->|{_SCRIPT_END}).)*+(?:{_SCRIPT_END})?+"
)
_SCRIPT_ESCAPE = rf"<!(?=--)(?:[^<-]++|{_NESTED_SCRIPT}|(?!-->|{_SCRIPT_END}).)*+"
_SCRIPT_CONTENT = rf"(?:[^<]++|{_SCRIPT_ESCAPE}|(?!{_SCRIPT_END})<)*+"
_SCRIPT = f"{_SCRIPT_START}{_TAG_REST}{_SCRIPT_CONTENT}"


def extract_script_content(html: Column | str, id_contains: str) -> Column:
    """Return the raw content of the first script whose id contains `id_contains`.

    The result is an empty string if no script matches.
    """
    id_pattern = literal_pattern(id_contains)
    id_value = rf"""(?:"[^"]*?|'[^']*?|(?!["'])[^{_SPACE}>]*?){id_pattern}"""
    target = rf"{_SCRIPT_START}(?=(?:(?!{_ID}){_ATTRIBUTE})*+{_ID}{_EQUALS}{id_value})"
    skip = rf"[^<]++|(?!{target})(?:{_COMMENT}|{_SCRIPT}|{_TEXT_ELEMENT}|{_TAG}|{_DECLARATION}|<)"
    return regexp_extract(
        html, rf"(?s)\A(?:{skip})*+{target}{_TAG_REST}({_SCRIPT_CONTENT})", 2
    )
