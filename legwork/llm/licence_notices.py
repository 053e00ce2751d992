"""Licence names and notice templates used to train the licence classifier and confirm matches."""

from itertools import product

UNKNOWN_FAMILY = "unknown"

# The names and SPDX identifiers of each licence family.
LICENCE_NAMES = {
    "MIT": ("MIT", "the MIT License", "the Expat License"),
    "ISC": ("ISC", "the ISC License"),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause", "the BSD License", "a BSD-style license"),
    "Apache": ("Apache-2.0", "the Apache License", "the Apache License, Version 2.0"),
    "MPL": (
        "MPL-2.0",
        "the Mozilla Public License",
        "the Mozilla Public License, v. 2.0",
    ),
    "GPL": (
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
        "the GNU GPL",
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
    ),
    "LGPL": (
        "LGPL-2.1",
        "LGPL-3.0",
        "the GNU LGPL",
        "the GNU Lesser General Public License",
        "the GNU Lesser General Public License, version 3",
    ),
    "AGPL": (
        "AGPL-3.0",
        "the GNU AGPL",
        "the GNU Affero General Public License",
        "the GNU Affero General Public License, version 3",
    ),
    "CC-BY": (
        "CC BY 3.0",
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 3.0",
        "CC BY-SA 4.0",
        "the Creative Commons Attribution-ShareAlike License",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 3.0",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
    "public-domain": ("CC0", "CC0 1.0 Universal", "the Unlicense"),
}

# Common licence grant statements, with a placeholder for the licence name.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "This software is distributed under the terms of {}.",
    "Text is available under {}.",
    "Use of this source code is governed by {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} Public License as published by the Free Software Foundation."
)

# Opening excerpts from the licence texts and their standard notices.
NOTICES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "GPL": (_GNU_NOTICE.format("General"),),
    "LGPL": (_GNU_NOTICE.format("Lesser General"),),
    "AGPL": (_GNU_NOTICE.format("Affero General"),),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright by the authors. All rights reserved.",
        "Proprietary and confidential. Unauthorized copying is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
}

# Hard negatives: synthetic names and sentences that resemble a notice but grant no known licence.
NEGATIVE_NAMES = (
    "the Example License",
    "a commercial license",
    "the Sample Public License, version 2.0",
    "state law",
    "a separate agreement",
    "section 4.0",
)
NEGATIVE_SENTENCES = (
    "She renewed her driving license last week.",
    "The restaurant is licensed to sell wine.",
    "The prisoner was released under supervision.",
    "Version 2.0 of the software was released in 2019, and version 3 a year later.",
    "He studied at MIT and then worked on BSD systems.",
    "The Apache web server reads this file when it starts.",
    "The general public may use the library free of charge.",
    "All seats are reserved, and human rights apply to all.",
    "Creative work needs attribution, as the House of Commons was told.",
    "The gnu is a lesser known antelope.",
    "Register a public domain name for your source code.",
    "Permission was granted to copy the documentation.",
    "This article compares the MIT License with others and explains how to choose one.",
    "What does the GNU General Public License mean for a business?",
    "The terms and conditions are available in the international edition.",
)


def templates() -> list[tuple[str, str]]:
    """Return ``(family, text)`` pairs for all name and grant combinations and all notices."""
    grant_notices = [
        (family, grant.format(name))
        for family, names in LICENCE_NAMES.items()
        for name, grant in product(names, GRANT_TEMPLATES)
    ]
    return grant_notices + [
        (family, text) for family, texts in NOTICES.items() for text in texts
    ]


def build_hard_negatives() -> list[str]:
    """Return examples of the unknown class that share vocabulary with the templates."""
    return [
        grant.format(name) for name, grant in product(NEGATIVE_NAMES, GRANT_TEMPLATES)
    ] + [*NEGATIVE_SENTENCES]
