"""License names, standard notices and SPDX tags used for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice and the key phrases that a match must contain verbatim.

    If no key phrases are given, the whole text is required.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# The three most common licenses, matched by name only.
NAME_TEMPLATES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("gpl", "General Public License"),
)

# Excerpts from the published licenses and their recommended notices.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    LicenseTemplate(
        "gpl-2.0",
        "GNU General Public License, version 2",
        ("General Public", "version 2"),
    ),
    LicenseTemplate(
        "gpl-3.0",
        "GNU General Public License, version 3",
        ("General Public", "version 3"),
    ),
    *(
        LicenseTemplate(
            f"gpl-{version}.0",
            "under the terms of the GNU General Public License as published by the Free Software "
            f"Foundation, either version {version} of the License, or (at your option) any later "
            "version",
            ("GNU General Public", f"version {version}"),
        )
        for version in (2, 3)
    ),
    LicenseTemplate(
        "lgpl", "GNU Lesser General Public License", ("Lesser General Public",)
    ),
    LicenseTemplate(
        "agpl", "GNU Affero General Public License", ("Affero General Public",)
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("for any purpose", "with or without fee"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal", ("CC0 1.0",)),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate(
        "cc-by", "Creative Commons Attribution 4.0 International", ("Attribution 4.0",)
    ),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate(
        "cc-by-sa",
        "Creative Commons Attribution-ShareAlike",
        ("Attribution-ShareAlike",),
    ),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate(
        "cc-by-nc", "Creative Commons Attribution-NonCommercial", ("NonCommercial",)
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

# Maps identifiers from the SPDX license list to their labels.
_SPDX_LABELS = {
    "AGPL-3.0": "agpl",
    "Apache-2.0": "apache-2.0",
    "BSD-2-Clause": "bsd",
    "BSD-3-Clause": "bsd",
    "CC-BY-4.0": "cc-by",
    "CC0-1.0": "cc0",
    "EPL-2.0": "epl-2.0",
    "GPL-2.0": "gpl-2.0",
    "GPL-3.0": "gpl-3.0",
    "ISC": "isc",
    "LGPL-2.1": "lgpl",
    "LGPL-3.0": "lgpl",
    "MIT": "mit",
    "MPL-2.0": "mpl-2.0",
    "Unlicense": "unlicense",
}
# The one-line SPDX header that many source files use instead of a full notice.
SPDX_TEMPLATES = tuple(
    LicenseTemplate(label, f"SPDX-License-Identifier: {identifier}")
    for identifier, label in _SPDX_LABELS.items()
)

TEMPLATES = NAME_TEMPLATES + NOTICE_TEMPLATES + SPDX_TEMPLATES
