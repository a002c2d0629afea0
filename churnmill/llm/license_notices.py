"""Standard license notice templates, and hard negatives that only resemble them."""

NOTICE_TEMPLATES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0",
        "Distributed under the terms of the Apache Software License",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "MIT": (
        "Released under the MIT License",
        "This project is licensed under the terms of the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "SPDX-License-Identifier: MIT",
    ),
    "BSD": (
        "Distributed under the BSD 3-Clause License",
        "Use of this source code is governed by a BSD-style license",
        "Licensed under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "ISC": (
        "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        "SPDX-License-Identifier: ISC",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "GPL": (
        "Licensed under the GNU General Public License, version 3",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Released under the GNU GPL",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 2.1",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "Released under the GNU LGPL",
        "SPDX-License-Identifier: LGPL-2.1",
    ),
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "Released under the GNU AGPL",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "https://creativecommons.org/licenses/by/4.0/",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0",
        "Text is available under the Creative Commons Attribution-ShareAlike License",
        "https://creativecommons.org/licenses/by-sa/4.0/",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "https://creativecommons.org/licenses/by-nd/4.0/",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-NC-SA 4.0",
        "Licensed under CC BY-NC-ND 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "Available under the Creative Commons Attribution-NonCommercial-ShareAlike License",
        "https://creativecommons.org/licenses/by-nc/4.0/",
    ),
    "public-domain": (
        "This work is dedicated to the public domain",
        "Released under CC0 1.0 Universal",
        "This is free and unencumbered software released into the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "No part of this publication may be reproduced without prior written permission",
        "Proprietary and confidential. Unauthorized copying is strictly prohibited",
    ),
}

HARD_NEGATIVES = (
    "She was licensed under the state board to practise medicine",
    "He lost his driving license and was released under supervision",
    "Researchers at MIT released a new version of the study",
    "The Apache helicopter flew under the bridge",
    "Install the Apache web server, version 2.4",
    "The general public is not permitted to use this entrance",
    "All seats are reserved, and human rights come first",
    "The gnu is a lesser known antelope",
    "Mozilla released a public version of its browser",
    "Creative work needs attribution and a free mind",
    "You can obtain a copy of the form free of charge",
    "The domain is available to any person with permission",
    "Please read the terms of the license before you use the software",
    "This work is licensed under the terms of a separate agreement",
    "Distributed under the Example Community License, version 1.0",
    "The code runs on BSD and GNU systems",
    "Er kommt mit dem Zug",
)

# Words too common to be unigram features. Numbers and single letters are also treated as stop words.
STOP_WORDS = frozenset(
    "all an and any are at be by can for he her his in into is it its may no not of on or our she the "
    "this to was we with you".split()
)
