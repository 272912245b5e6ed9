"""Licence texts and statements to look for, as (licence, text)."""

#: How programs name their GNU licence, by (licence, what it covers, its name, its version).
GNU_NOTICE = """This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version."""
GNU_NOTICES = [
    ("GPL", "program", "General", "2"),
    ("LGPL", "library", "Library General", "2"),
    ("LGPL", "library", "Lesser General", "2.1"),
    ("LGPL", "library", "Lesser General", "3"),
    ("LGPL", "program", "Lesser General", "3"),
    ("AGPL", "program", "Affero General", "3"),
]

#: How the Creative Commons licences open.
CC_TEXT = """By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and
conditions of this Creative Commons {} 4.0 International Public License ("Public License"). To the extent this Public
License may be interpreted as a contract, You are granted the Licensed Rights in consideration of Your acceptance of
these terms and conditions"""
CC_NAMES = [
    ("CC-BY", "Attribution"),
    ("CC-BY-SA", "Attribution-ShareAlike"),
    ("CC-BY-NC", "Attribution-NonCommercial"),
    ("CC-BY-ND", "Attribution-NoDerivatives"),
    ("CC-BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("CC-BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]

TEXTS = [
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    (
        "BSD",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution.""",
    ),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
    ),
    (
        "GPL",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
option) any later version.""",
    ),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    ),
    (
        "EPL-2.0",
        """This program and the accompanying materials are made available under the terms of the Eclipse Public
License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/""",
    ),
    (
        "BSL-1.0",
        """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
software and accompanying documentation covered by this license (the "Software") to use, reproduce, display,
distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit
third-parties to whom the Software is furnished to do so""",
    ),
    (
        "Zlib",
        """Permission is granted to anyone to use this software for any purpose, including commercial applications,
and to alter it and redistribute it freely, subject to the following restrictions""",
    ),
    (
        "Unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means.""",
    ),
    (
        "CC0",
        """The person who associated a work with this deed has dedicated the work to the public domain by waiving all
of his or her rights to the work worldwide under copyright law, including all related and neighboring rights, to the
extent allowed by law.""",
    ),
    *((licence, GNU_NOTICE.format(*names)) for licence, *names in GNU_NOTICES),
    *((licence, CC_TEXT.format(name)) for licence, name in CC_NAMES),
]

#: How one line says under which licence a text stands.
STATEMENTS = [
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "Published under {}",
    "This work is licensed under {}",
    "This file is licensed under {}",
]

#: What such a line calls each licence.
NAMES = [
    ("MIT", ["the MIT License", "the MIT licence"]),
    ("ISC", ["the ISC License"]),
    ("BSD", ["the BSD License", "the 3-Clause BSD License", "the 2-Clause BSD License"]),
    ("Apache-2.0", ["the Apache License, Version 2.0", "the Apache License 2.0"]),
    ("GPL", ["the GNU General Public License, version 3", "the GNU General Public License, version 2", "the GPL"]),
    ("LGPL", ["the GNU Lesser General Public License"]),
    ("AGPL", ["the GNU Affero General Public License"]),
    ("MPL-2.0", ["the Mozilla Public License 2.0"]),
    ("CC-BY", ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"]),
    ("CC-BY-SA", ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"]),
    ("CC-BY-NC", ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"]),
    ("CC-BY-ND", ["CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0 International License"]),
    ("CC-BY-NC-SA", ["CC BY-NC-SA 4.0", "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"]),
    ("CC-BY-NC-ND", ["CC BY-NC-ND 4.0", "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"]),
    ("CC0", ["CC0 1.0"]),
]
