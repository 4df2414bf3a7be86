"""Known person names, grouped into pools of interchangeable surrogates."""

from typing import NamedTuple

FEMALE, MALE = "female", "male"

Pools = tuple[tuple[str, ...], ...]


class NamePools(NamedTuple):
    """Disjoint pools, each containing two or more capitalised names in a single script."""

    female: Pools
    male: Pools
    family: Pools

    @property
    def given(self) -> Pools:
        return self.female + self.male


def _parse_pools(*name_lists: str) -> Pools:
    return tuple(tuple(names.split()) for names in name_lists)


# Common given names and family names, by language.
COMMON_NAMES = NamePools(
    female=_parse_pools(
        "Alice Barbara Elizabeth Emily Emma Jane Jennifer Jessica Linda Mary Olivia Sarah Susan",
        "Anna Birgit Claudia Hannah Julia Katrin Monika Petra Sabine Ursula",
        "Amélie Brigitte Chloé Françoise Isabelle Marie Nathalie Sophie Sylvie",
        "Beatriz Carmen Cristina Isabel Laura Lucía Maria María Marta Sofía",
        "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
    ),
    male=_parse_pools(
        "Andrew Daniel David James John Joseph Matthew Michael Richard Robert Thomas William",
        "Andreas Dieter Hans Jürgen Klaus Lukas Markus Peter Stefan Wolfgang",
        "Alain Antoine François Jacques Julien Louis Nicolas Philippe Pierre",
        "Alejandro Antonio Carlos Diego Francisco Javier José Juan Manuel Miguel",
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
        "Γιώργος Δημήτρης Ιωάννης Κώστας Νίκος Παναγιώτης",
    ),
    family=_parse_pools(
        "Anderson Brown Clark Davis Harris Johnson Jones Miller Smith Taylor Williams Wilson",
        "Becker Fischer Hoffmann Meyer Müller Schmidt Schneider Schulz Wagner Weber",
        "Bernard Dubois Dupont Durand Fournier Girard Lefebvre Leroy Moreau",
        "Fernández García Gómez González López Martínez Pérez Rodríguez Sánchez",
    ),
)

# Titles that precede a name, mapped to the gender they imply. Abbreviated titles may end with a
# full stop.
ABBREVIATED_TITLES = {
    **dict.fromkeys(("Mlle", "Mme", "Mrs", "Ms", "Sra", "Srta"), FEMALE),
    **dict.fromkeys(("Mr", "Sr"), MALE),
    **dict.fromkeys(("Dr", "Prof")),
}
TITLES = {
    **dict.fromkeys(("Frau", "Madame", "Miss", "Señora", "г-жа"), FEMALE),
    **dict.fromkeys(("Herr", "Monsieur", "Señor", "г-н"), MALE),
}

# Surname particles are part of a name's format, so surrogates preserve them.
SURNAME_PARTICLES = (
    "bin",
    "da",
    "de",
    "de la",
    "del",
    "di",
    "du",
    "van",
    "van den",
    "van der",
    "von",
)

# These surname suffixes indicate gender, so surrogates preserve them.
GENDERED_SUFFIXES = (
    *("dóttir", "sson", "ova", "ová", "ov", "eva", "ev", "ska", "ski"),
    *("ова", "ов", "ева", "ев", "ина", "ин", "ская", "ский"),
    *("ου", "ος", "ης"),
)
