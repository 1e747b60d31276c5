"""Detect PII: names; email, IP and street addresses; account, card, insurance and phone numbers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    inline,
    lit,
    size,
    transform,
    upper,
    when,
    zip_with,
)

from beatbook.llm.corpus import doc_join_key
from beatbook.llm.expressions import find_all, let, match_spans

# Common given names, keyed by script and typically associated gender.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Hannah Isabel Jane "
        "Jennifer Julia Laura Linda Lucía Maria Marie Mary Olivia Patricia Sarah Sophie Susan"
    ).split(),
    ("latin", "male"): (
        "Antonio Carlos Charles Daniel David François George Hans James Javier John José Joseph "
        "Juan Klaus Louis Michael Paul Peter Pierre Richard Robert Stefan Thomas William Wolfgang"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος".split(),
}
# Honorifics that precede a name.
TITLES = "Mr Mrs Ms Miss Mx Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Señor Señora".split()
# Particles that may precede a surname.
PARTICLES = "da de del den der di du la le van von zu".split()
# English street name suffixes.
STREET_TYPES = "Ave Avenue Blvd Boulevard Drive Lane Rd Road St Street Terrace".split()

_NAME_WORD = r"\p{Lu}\p{Ll}{1,30}+(?:\p{Lu}\p{Ll}{1,30}+)?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"(?::\p{XDigit}{1,4}+)"
# Regex for each kind of PII, in match priority order.
PII_PATTERNS = {
    "email": (
        r"(?:[\p{LC}\d][\p{LC}\d._%+-]{0,63}+|\p{Lo}(?<!\p{Lo}{2})\p{Lo}{0,63}+)@"
        r"(?:(?:[\p{LC}\d-]{1,63}+\.){1,8}\p{LC}{2,24}|(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24})"
    ),
    "ip": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"(?i:[23]\p{{XDigit}}{{3}}|fe80)(?:{_HEXTET}{{7}}|{_HEXTET}{{0,5}}:{_HEXTET}{{1,6}})",
    "account": r"[A-Z]{2}\d{2} ?[A-Z\d]{4}(?: ?\d{4}){2,5}(?: ?\d{1,3})?",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "insurance": r"\d{3}-\d{2}-\d{4}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}[ .-]\d{1,4}(?:[ .-]\d{6,8}|(?:[ .-]\d{2,4}){2,4})|\+\d{8,15}"
    ),
    "street": rf"[1-9]\d{{0,4}}+(?: {_NAME_WORD}){{1,3}} (?:{'|'.join(STREET_TYPES)})",
}

# Uncased letters count as word boundaries, since Chinese and Thai put no spaces around numbers.
_START = r"(?<![\p{LC}\d])"
_END = r"(?![\p{LC}\d])"
_COMBINED_PII_PATTERN = "|".join(PII_PATTERNS.values())
_GIVEN_NAME_PATTERN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_TITLE_PATTERN = "|".join(TITLES)
_NAME_CONTINUATION_PATTERN = (
    rf" (?:\p{{Lu}}\. ?|(?:{'|'.join(PARTICLES)}) |[ODd]['’])*+{_NAME_WORD}"
)
# The possessive quantifier never backtracks, so each word checks its own end boundary.
# The period after a title does not end the name.
_PERSON_PATTERN = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.?{_NAME_CONTINUATION_PATTERN})(?:(?:{_TITLE_PATTERN})\.?|{_GIVEN_NAME_PATTERN})"
    rf"(?:(?:\.(?<= (?:{_TITLE_PATTERN})\.))?{_NAME_CONTINUATION_PATTERN}{_END}|-{_NAME_WORD}{_END})++"
)


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per PII mention: ``doc``, ``start``, ``end``, ``mention`` and ``kind``.

    Offsets are in code points. A person's name is a title or known given name followed by all
    consecutive capitalized words, including any initials, particles and hyphens between them. Every
    occurrence of those name words in the same text is a mention of kind ``name``, so standalone and
    uppercase surnames are detected too.
    """
    text = col("text")
    full_names = array_join(find_all(text, _with_boundaries(_PERSON_PATTERN)), " ")
    name_tokens = transform(
        array_except(find_all(full_names, _NAME_WORD), lit(TITLES)), upper
    )

    def find_matches(pattern: str) -> Column:
        return zip_with(
            match_spans(text, _with_boundaries(pattern)),
            find_all(text, _with_boundaries(pattern)),
            lambda span, matched_text: span.withField("mention", matched_text),
        )

    def extract_mentions(known_names: Column) -> Column:
        def is_pii(candidate: Column) -> Column:
            return candidate.mention.rlike(r"[\d@]") | array_contains(
                known_names, upper(candidate.mention)
            )

        with_names = F.filter(
            find_matches(rf"{_COMBINED_PII_PATTERN}|{_NAME_WORD}|\p{{Lu}}{{2,62}}+"),
            is_pii,
        )
        return when(size(known_names) > 0, with_names).otherwise(
            find_matches(_COMBINED_PII_PATTERN)
        )

    # Every PII pattern requires a digit or an at sign, which makes for a much cheaper prefilter.
    matches_pii_pattern = text.rlike(r"[\d@]") & text.rlike(
        _with_boundaries(_COMBINED_PII_PATTERN)
    )
    flagged = docs.filter(
        matches_pii_pattern | text.rlike(_with_boundaries(_PERSON_PATTERN))
    ).select(doc_join_key(), "text")
    kinds = (
        when(col("mention").rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in PII_PATTERNS.items()
    )
    mentions = flagged.select("doc", inline(let(name_tokens, extract_mentions)))
    return mentions.withColumn("kind", coalesce(*kinds, lit("name")))


def _with_boundaries(pattern: str) -> str:
    return f"{_START}(?:{pattern}){_END}"
