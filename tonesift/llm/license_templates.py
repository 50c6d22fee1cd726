"""Text templates matched by the license scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Reference text that identifies the license ``label``.

    At least ``min_coverage`` of its words must match in order. A value of 1 also disallows gaps.
    """

    label: str
    text: str
    min_coverage: float = 1.0


BASE_PHRASES = (
    Template("mit", "under the MIT license"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

# Alternative names and SPDX identifiers of common licenses.
LICENSE_NAMES = (
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template("bsd", "SPDX-License-Identifier: BSD"),
    Template("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    Template("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    Template("gpl-2", "GNU General Public License, version 2"),
    Template("gpl-3", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("mpl-2", "Mozilla Public License, version 2"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-sa", "CC BY-SA 4.0"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("all-rights-reserved", "All rights reserved"),
)

_GPL_NOTICE = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
    General Public License as published by the Free Software Foundation; either version {} of the License, or
    (at your option) any later version."""

# Standard notices that these licenses ask users to include. They often appear reworded.
NOTICES = (
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software.""",
        0.7,
    ),
    Template(
        "apache-2",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
        0.7,
    ),
    Template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer.""",
        0.7,
    ),
    Template("gpl-2", _GPL_NOTICE.format(2), 0.7),
    Template("gpl-3", _GPL_NOTICE.format(3), 0.7),
    Template("lgpl", _GPL_NOTICE.format(3).replace("GNU", "GNU Lesser"), 0.7),
    Template(
        "lgpl",
        _GPL_NOTICE.format(2.1)
        .replace("GNU", "GNU Lesser")
        .replace("program", "library"),
        0.7,
    ),
    Template("agpl", _GPL_NOTICE.format(3).replace("GNU", "GNU Affero"), 0.7),
    Template(
        "mpl-2",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at""",
        0.7,
    ),
    Template(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software""",
        0.7,
    ),
)

TEMPLATES = (*BASE_PHRASES, *LICENSE_NAMES, *NOTICES)
