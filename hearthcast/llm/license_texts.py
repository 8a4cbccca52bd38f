"""Licence notice templates, used to confirm findings and to generate the default training set."""

import random
from collections.abc import Sequence

NO_LICENSE = "none"
UNKNOWN = "unknown"

# Common names for each licence family. The last entry represents all other licences.
LICENSE_NAMES = {
    "apache": [
        "Apache License, Version 2.0",
        "Apache 2.0 License",
        "Apache-2.0",
        "Apache Software License",
    ],
    "bsd": ["BSD License", "BSD 3-Clause License", "BSD-2-Clause", "BSD-style license"],
    "cc-by": [
        "CC BY 4.0",
        "CC-BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "cc-by-nc": [
        "CC BY-NC 4.0",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial License",
    ],
    "cc-by-nd": [
        "CC BY-ND 4.0",
        "CC-BY-ND 3.0",
        "Creative Commons Attribution-NoDerivatives License",
    ],
    "cc-by-sa": [
        "CC BY-SA 4.0",
        "CC-BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike License",
    ],
    "gpl": [
        "GNU General Public License",
        "GNU Affero General Public License",
        "GNU GPL",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ],
    "lgpl": ["GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1"],
    "mit": ["MIT License", "MIT Licence", "Expat License"],
    "mpl": ["Mozilla Public License", "MPL-2.0"],
    "public-domain": ["CC0 1.0", "Unlicense", "CC0 Public Domain Dedication"],
    UNKNOWN: [
        "Artistic License",
        "Boost Software License",
        "Common Development and Distribution License",
        "Eclipse Public License",
        "European Union Public Licence",
        "GNU Free Documentation License",
        "Open Database License",
        "Open Font License, Version 1.1",
    ],
}

# Standard clauses from each family's licence text or file header.
LICENSE_CLAUSES = {
    "apache": [
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."
    ],
    "lgpl": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation"
    ],
    "mit": [
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ],
    "mpl": [
        "If a copy of the MPL was not distributed with this file, You can obtain one at"
    ],
    "proprietary": [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Proprietary and confidential. Unauthorized copying is strictly prohibited.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
    ],
}

# Format strings for notices that refer to a licence by name.
_NOTICE_TEMPLATES = [
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}, version 3.",
    "Text is available under the {}; additional terms may apply.",
    "Distributed under the terms of the {}. See the LICENSE file for details.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
]

# Ordinary sentences that share vocabulary with licence notices.
_HARD_NEGATIVES = [
    "You need a driving license to rent a car, and the terms are in the contract.",
    "The driver lost the license after a second offence.",
    "A fishing licence costs little, and a hunting license more.",
    "Students at MIT and other schools took part.",
    "The general public may use the library free of charge.",
    "A team at MIT released version 2.0 of the software in 2019.",
    "The Apache lived in the south-west, and this work tells of their rights.",
    "All seats are reserved, and all rights of way are shown on the map.",
    "The bar is licensed to sell wine under the new law.",
    "It was a creative answer to the tragedy of the commons.",
    "The domain is open to the public, but the source of the file is not known.",
    "See section 4.0, table 3.0 and figure 1.0 for details.",
    "Send a copy by mail, with the office in cc.",
    "Copyright law gives any person permission to quote a part of a publication.",
    "The following conditions must be met for the program to work as it is written.",
]


def templates() -> dict[str, list[str]]:
    """Return the templates for each known family. A paragraph must match one to be confirmed."""
    return {
        family: LICENSE_NAMES.get(family, []) + LICENSE_CLAUSES.get(family, [])
        for family in LICENSE_NAMES | LICENSE_CLAUSES
        if family != UNKNOWN
    }


def generate_training_paragraphs(
    background: Sequence[str] = (), per_class: int = 160, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate synthetic training paragraphs as ``(text, family)`` pairs.

    Notices appear alone, after a copyright line or after prose. ``background`` is prose without
    notices, which supplies negative examples representative of the corpus.
    """
    rng = random.Random(seed)

    def sample_prose() -> str:
        return rng.choice(
            background if background and rng.random() < 0.7 else _HARD_NEGATIVES
        )

    def make_license_name() -> str:
        return "".join(rng.choices("aeioulnrst", k=7)) + rng.choice(
            [" License", " Public License", " Licence 2.0"]
        )

    def make_notice(family: str) -> str:
        if family in LICENSE_NAMES and (
            family not in LICENSE_CLAUSES or rng.random() < 0.7
        ):
            name = (
                make_license_name()
                if family == UNKNOWN and rng.random() < 0.5
                else rng.choice(LICENSE_NAMES[family])
            )
            notice = rng.choice(_NOTICE_TEMPLATES[family == UNKNOWN :]).format(name)
        else:
            notice = rng.choice(LICENSE_CLAUSES[family])
        copyright_line = f"Copyright (c) {rng.randint(1990, 2030)} the authors."
        variants = [
            notice,
            f"{copyright_line} {notice}",
            f"{copyright_line} All rights reserved. {notice}",
            f"{sample_prose()} {notice}",
        ]
        return rng.choices(variants, [10, 2, 1, 5])[0]

    def make_template_negative() -> str:
        statement = rng.choice(_NOTICE_TEMPLATES).format(
            " ".join(rng.choices(sample_prose().split() or [""], k=2))
        )
        return " ".join(
            word for word in statement.split() if "licen" not in word.lower()
        )

    def make_word_dropout_negative() -> str:
        words = " ".join(rng.choices(_HARD_NEGATIVES, k=3)).split()
        return " ".join(word for word in words if rng.random() < 0.4)

    def make_prose_negative() -> str:
        max_words = rng.choice([1, 3, 8, None, None, None])
        return " ".join(
            " ".join(sample_prose() for _ in range(rng.choice([1, 1, 2, 5]))).split()[
                :max_words
            ]
        )

    notices = [
        (make_notice(family), family)
        for family in LICENSE_NAMES | LICENSE_CLAUSES
        for _ in range(per_class)
    ]
    negatives = [
        generate()
        for generate, multiplier in (
            (make_prose_negative, 8),
            (make_template_negative, 2),
            (make_word_dropout_negative, 4),
        )
        for _ in range(multiplier * per_class)
    ]
    return notices + [(text, NO_LICENSE) for text in negatives]
