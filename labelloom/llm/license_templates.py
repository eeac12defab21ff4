"""Training data for the licence classifier: standard notices and names per family, plus hard negatives."""

_GNU_GRANT = "you can redistribute it and/or modify it under the terms of the"

TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.",
    ],
    "BSD": [
        "Licensed under the BSD 3-Clause License.",
        "Licensed under the BSD 2-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met.",
    ],
    "ISC": [
        "Licensed under the ISC License.",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted.",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "GPL": [
        "Licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 2.",
        "SPDX-License-Identifier: GPL",
        f"This program is free software: {_GNU_GRANT} GNU General Public License.",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License.",
        "SPDX-License-Identifier: LGPL",
        f"This library is free software; {_GNU_GRANT} GNU Lesser General Public License.",
    ],
    "AGPL": [
        "Licensed under the GNU Affero General Public License.",
        "SPDX-License-Identifier: AGPL",
        f"This program is free software: {_GNU_GRANT} GNU Affero General Public License.",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ],
    "CC-BY-ND": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is marked with CC0 1.0 Universal.",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    "proprietary": [
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ],
}

# Licence name variants per family, as they appear in notices, without a version.
NAMES = {
    "MIT": [
        "MIT License",
        "MIT licensed",
        "License: MIT",
        "under MIT",
        "MIT-style license",
        "Expat License",
    ],
    "BSD": [
        "BSD License",
        "BSD licensed",
        "License: BSD",
        "BSD 3-Clause",
        "BSD 2-Clause",
        "3-clause BSD",
        "New BSD",
    ],
    "ISC": ["ISC License", "ISC licensed", "License: ISC", "under ISC"],
    "Apache": [
        "Apache License",
        "Apache licensed",
        "License: Apache",
        "Apache-2.0",
        "Apache Software License",
    ],
    "MPL": ["Mozilla Public License", "MPL", "MPLv"],
    "GPL": [
        "GNU General Public License",
        "General Public License",
        "GNU Public License",
        "GNU GPL",
        "GPL",
        "GPLv",
    ],
    "LGPL": [
        "Lesser General Public License",
        "GNU Library General Public License",
        "GNU Lesser GPL",
        "LGPL",
        "LGPLv",
    ],
    "AGPL": [
        "Affero General Public License",
        "GNU Affero GPL",
        "GNU AGPL",
        "AGPL",
        "AGPLv",
    ],
    "CC-BY": ["CC BY", "Creative Commons Attribution", "Creative Commons BY"],
    "CC-BY-SA": [
        "CC BY-SA",
        "Creative Commons BY-SA",
        "Creative Commons Attribution-ShareAlike",
        "Creative Commons Attribution-Share Alike",
    ],
    "CC-BY-ND": [
        "CC BY-ND",
        "Creative Commons BY-ND",
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivs",
        "Creative Commons Attribution-No Derivative Works",
    ],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons BY-NC",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-Non-Commercial-Share Alike",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "Creative Commons Attribution-NonCommercial-NoDerivs",
    ],
    "public-domain": [
        "CC0",
        "Creative Commons Zero",
        "Unlicense",
        "in the public domain",
        "into the public domain",
    ],
    "proprietary": [
        "proprietary license",
        "proprietary and confidential",
        "confidential and proprietary",
    ],
}
VERSIONS = [
    "",
    "",
    "",
    "2",
    "3",
    "2.0",
    "2.1",
    "3.0",
    "4.0",
    "v2",
    "v3 or later",
    "Version 2.0",
    "4.0 International",
]

# Licences outside the listed families, which must be classified as unknown.
OTHER_NAMES = [
    "Academic Free License",
    "Artistic License",
    "Common Development and Distribution License",
    "Common Public License",
    "Eclipse Public License",
    "EPL",
    "European Union Public License",
    "GNU Free Documentation License",
    "LaTeX Project Public License",
    "License: zlib",
    "Microsoft Public License",
    "Open Data Commons Attribution License",
    "Open Software License",
    "PHP licensed",
    "Python Software Foundation License",
    "same license",
    "SIL Open Font License",
    "X-style license",
]

# Format strings for licence notices; the placeholder is replaced with a licence name.
NOTICE_FORMATS = [
    "{}",
    "The {}",
    "License: {}",
    "{} license",
    "SPDX-License-Identifier: {}",
    "Copyright (c) the authors, {}",
    "Image by its author, {}, via the archive",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {} license.",
    "Distributed under the terms of the {}.",
    "Published under a {} license.",
    "This project is licensed under the {}; see the LICENSE file for details.",
    "This software is provided under the {}, without any warranty.",
    "The source code is made available under {}.",
    "This file is covered by the {}.",
    "Use of this package is governed by the {}.",
    "Except where otherwise noted, content on this site is licensed under a {} license.",
    "This is an open access article distributed under the {}, which permits use in any medium.",
    "You may copy, modify and share this work according to the {}.",
    "Licensed under the {}; you may not use this file except in compliance with the License.",
    "You should have received a copy of the {} along with this program.",
    "It is free software, subject to the {} as published by the foundation, or any later version.",
    "We use the {} for all code in this repository.",
]

HARD_NEGATIVES = [
    "The Apache people live in the south-west.",
    "The server runs on BSD, and the ISC maintains its name service.",
    "Please cc me by Friday.",
    "The public was asked to register a domain in the morning.",
    "The attribution of the painting is not certain.",
    "A commercial vehicle needs a license of its own.",
    "The meeting was confidential, and the recipe is proprietary.",
    "Clause 3 of the new contract was released by the MIT press office.",
    "She lost her driving license last year.",
    "The bar is licensed under the local liquor act.",
    "The prisoner was released under the terms of the treaty.",
    "The museum is open to the general public and entry is free of charge.",
    "All seats are reserved for members.",
    "Human rights belong to all people.",
    "He studied at MIT and wrote software for the Apache web server.",
    "Er kommt mit dem Zug.",
    "This work is about the second version of the program.",
    "Version 2.0 was released in the spring, and version 3 or 4.0 will follow.",
    "You need written permission to use the library.",
    "The gnu is a lesser known antelope.",
    "The House of Commons debated support for creative work.",
    "This work is licensed under the terms that the publisher sets.",
    "See the documentation files for the license.",
    "SPDX-License-Identifier: LicenseRef-Other",
]
