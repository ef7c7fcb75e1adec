"""Training text for the licence classifier: the names and standard passages of public licences."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple


class LicenceWording(NamedTuple):
    """The ``names`` that notices use for a licence, and ``passages`` that count as standalone notices."""

    names: tuple[str, ...]
    passages: tuple[str, ...] = ()


# Format strings for notices that name a licence.
NOTICE_FORMS = (
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This software is distributed under the terms of the {}.",
    "The text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {} that can be found in the LICENSE file.",
    "Copyright 2020 the authors. All rights reserved. Published under the {}.",
    "Licence: {}",
    "SPDX-License-Identifier: {}",
)

# Format strings for negative examples that negate or only mention a licence.
MENTION_FORMS = (
    "This work is not licensed under the {}.",
    "It was never released under the {}.",
    "The code is no longer distributed under the {}.",
    "These files are not available under the {}.",
    "Our software isn't licensed under the {}, and is not released under it.",
    "This essay compares the {} with others and explains its history.",
)

# A licence name matches only in a heading or a paragraph with a grant bigram, and never with a negation bigram.
GRANT_BIGRAMS = (
    *(
        f"{verb} under"
        for verb in "available distributed licenced licensed provided published released".split()
    ),
    *(
        "it under",
        "governed by",
        "terms of",
        "license identifier",
        "licensed as",
        "licensed with",
    ),
)
NEGATION_BIGRAMS = tuple(
    f"{negation} {verb}"
    for negation in ("not", "never", "longer", "t")
    for verb in ("available", "distributed", "licenced", "licensed", "released")
)


def _build_creative_commons_wording(*variants: tuple[str, str]) -> LicenceWording:
    names = []
    for code, title in variants:
        names += [
            f"CC {code}",
            f"CC {code} 4.0",
            f"CC {code} 3.0",
            f"Creative Commons {title}",
        ]
        names += [
            f"Creative Commons {title} 4.0 International License",
            f"creativecommons.org/licenses/{code}/4.0",
        ]
    return LicenceWording(
        tuple(names),
        tuple(f"SPDX-License-Identifier: CC-{code}-4.0" for code, _ in variants),
    )


def _build_gnu_wording(
    code: str, titles: Sequence[str], *versions: str
) -> LicenceWording:
    names = [code, f"GNU {code}", *(f"GNU {title}" for title in titles)]
    passages = []
    for version in versions:
        short_version = version.removesuffix(".0")
        names += [
            f"{code}v{short_version}",
            f"{code}-{version}",
            *(f"GNU {title}, version {short_version}" for title in titles),
        ]
    for title in titles:
        passages += [
            f"you can redistribute it and/or modify it under the terms of the GNU {title} as published by the Free "
            "Software Foundation",
            f"You should have received a copy of the GNU {title} along with this",
        ]
    return LicenceWording(
        tuple(names),
        (*passages, f"SPDX-License-Identifier: {code}-{versions[-1]}-or-later"),
    )


FAMILIES = {
    "MIT": LicenceWording(
        ("MIT", "MIT License", "MIT Licence", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction",
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software.",
            "SPDX-License-Identifier: MIT",
        ),
    ),
    "Apache": LicenceWording(
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache 2.0",
            "Apache Software License",
        ),
        (
            "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
            "compliance with the License.",
            "You may obtain a copy of the License at www.apache.org/licenses/LICENSE-2.0",
            "SPDX-License-Identifier: Apache-2.0",
        ),
    ),
    "BSD": LicenceWording(
        (
            "BSD License",
            "BSD-style license",
            "BSD 2-Clause License",
            "BSD 3-Clause License",
            "New BSD License",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer.",
            "SPDX-License-Identifier: BSD-3-Clause",
        ),
    ),
    "MPL": LicenceWording(
        (
            "MPL",
            "MPL 2.0",
            "Mozilla Public License",
            "Mozilla Public License, version 2.0",
        ),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "SPDX-License-Identifier: MPL-2.0",
        ),
    ),
    "GPL": _build_gnu_wording("GPL", ["General Public License"], "1.0", "2.0", "3.0"),
    "LGPL": _build_gnu_wording(
        "LGPL",
        ["Lesser General Public License", "Library General Public License"],
        "2.0",
        "2.1",
        "3.0",
    ),
    "AGPL": _build_gnu_wording("AGPL", ["Affero General Public License"], "3.0"),
    "GFDL": LicenceWording(
        (
            "GFDL",
            "GFDL-1.3",
            "GNU Free Documentation License",
            "GNU Free Documentation License, version 1.2",
        ),
        (
            "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
            "Documentation License",
        ),
    ),
    "CC-BY": _build_creative_commons_wording(("BY", "Attribution")),
    "CC-BY-SA": _build_creative_commons_wording(("BY-SA", "Attribution-ShareAlike")),
    "CC-BY-ND": _build_creative_commons_wording(("BY-ND", "Attribution-NoDerivatives")),
    "CC-BY-NC": _build_creative_commons_wording(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "public-domain": LicenceWording(
        ("CC0", "CC0 1.0 Universal", "Unlicense", "Public Domain Dedication"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
            "This work is in the public domain.",
        ),
    ),
    "proprietary": LicenceWording(
        ("proprietary license",),
        (
            "All rights reserved.",
            "Copyright 2020. All rights reserved.",
            "Copyright (c) the authors. All rights reserved.",
            "No part of this publication may be reproduced without the prior written permission of the publisher.",
            "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
            "Tous droits réservés.",
            "Alle Rechte vorbehalten.",
            "Todos los derechos reservados.",
        ),
    ),
}

# Licences outside the known families. The last two are placeholders for names not seen in training.
OTHER_LICENCES = LicenceWording(
    (
        "Eclipse Public License 2.0",
        "European Union Public Licence",
        "Artistic License",
        "Boost Software License, Version 1.0",
        "Open Government Licence",
        "Open Font License",
        "Python Software Foundation License",
        "License",
        "License, version 3",
    )
)

# Synthetic hard negatives: prose that shares words with notices but grants no licence.
ORDINARY_PROSE = (
    "She studied physics at MIT and was released from the lab in May.",
    "Er kommt mit dem Zug und alle warten.",
    "The Apache helicopter landed near the river.",
    "We run Apache and version 2 of the database on BSD.",
    "You may renew a driving license or a fishing licence at the town hall.",
    "The bar is licensed to sell wine under the new terms.",
    "The general public has rights, and seats are reserved for the press.",
    "A gnu is a large antelope.",
    "Send it by mail and cc the office.",
    "The album was released under a different name.",
    "This work is a creative study of the commons and of attribution in art.",
    "Copyright law and the public domain are the subject of this text.",
    "This software reads the source code of a program from a file.",
    "Permission to copy the list was granted free of charge.",
)
