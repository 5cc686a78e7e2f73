"""Wording of common licences, as templates.

Markup: plain words must stand in the text as given; `[...]` may be missing, in whole; `{n}`
stands for up to n words of any kind, such as names. Case and punctuation do not count.
"""

from __future__ import annotations

#: Short mentions of a licence; each place counts by itself.
MENTIONS = [
    ("mit", "under the MIT License"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
]

#: Licence texts and notices by label.
NOTICES = [
    ("mit", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files [(the "Software")], to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions: The above copyright notice
        and this permission notice [(including the next paragraph)] shall be included in all copies or
        substantial portions of the Software. [THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
        KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS
        FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {12} BE LIABLE FOR ANY CLAIM,
        DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
        OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.]"""),
    ("isc", """
        Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear
        in all copies."""),
    ("bsd-2", """
        Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: [1.] Redistributions of source code must retain
        the above copyright notice, this list of conditions and the following disclaimer. [2.]
        Redistributions in binary form must reproduce the above copyright notice, this list of conditions
        and the following disclaimer in the documentation and/or other materials provided with the
        distribution."""),
    ("bsd-3", """
        Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: [1.] Redistributions of source code must retain
        the above copyright notice, this list of conditions and the following disclaimer. [2.]
        Redistributions in binary form must reproduce the above copyright notice, this list of conditions
        and the following disclaimer in the documentation and/or other materials provided with the
        distribution. [3.] Neither the name of {12} nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written permission."""),
    ("apache-2", """
        Licensed under the Apache License, Version 2.0 [(the "License")]; you may not use {3} except in
        compliance with the License. You may obtain a copy of the License at {8} Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on
        an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""),
    ("gpl-2", "GNU General Public License [as published by the Free Software Foundation;] [either] version 2"),
    ("gpl-2", "version 2 of the GNU General Public License"),
    ("gpl-3", "GNU General Public License [as published by the Free Software Foundation,] [either] version 3"),
    ("gpl-3", "version 3 of the GNU General Public License"),
    ("lgpl-2.1", "GNU Lesser General Public License [as published by the Free Software Foundation;] [either] version 2.1"),
    ("lgpl-3", "GNU Lesser General Public License [as published by the Free Software Foundation,] [either] version 3"),
    ("agpl-3", "GNU Affero General Public License [as published by the Free Software Foundation,] [either] version 3"),
    ("mpl-2", "Mozilla Public License[,] [v.] [version] 2.0"),
    ("cc-by", "Creative Commons Attribution [{1}.0] [International] License"),
    ("cc-by", "licensed under [a] CC BY 4.0"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial [{1}.0] [International] License"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike [{1}.0] [International] License"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc0", "CC0 1.0 [Universal]"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    ("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    ("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
]
