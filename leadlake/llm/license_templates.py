"""License templates for the scanner: license names, identifiers and standard notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """ASCII `text` that identifies a license. All `key_phrases` must match; if there are none, the full text must."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Unversioned names of the three most common license families.
FAMILY_NAMES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)

# Other public license names, abbreviations and SPDX identifiers.
OTHER_NAMES = (
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-2.0", "SPDX-License-Identifier: GPL-2.0"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template("gpl-3.0", "SPDX-License-Identifier: GPL-3.0"),
    Template("lgpl", "Lesser General Public License"),
    Template("agpl", "Affero General Public License"),
    Template("mpl", "Mozilla Public License"),
    Template("epl", "Eclipse Public License"),
    Template("bsd", "SPDX-License-Identifier: BSD"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc0", "CC0 1.0"),
)

# Opening sentences of public licenses that are usually quoted without the license name.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        ("permission is hereby granted", "free of charge", "without restriction"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("redistribution and use", "source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("permission to use, copy, modify", "with or without fee", "is hereby granted"),
    ),
    Template(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely",
        ("permission is granted to anyone", "redistribute it freely"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)

TEMPLATES = FAMILY_NAMES + OTHER_NAMES + NOTICES
