"""Passages of the full texts of common licenses.

Each stands in no other license or version listed here, so one is enough to tell them apart.
BSD alone is the part that its versions share.
"""

PASSAGES = {
    "AGPL-3.0": [
        "your modified version must prominently offer all users interacting with it remotely through a computer network (if your version supports such interaction) an opportunity to receive",
    ],
    "Apache-2.0": [
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "apache license version 2 0 january 2004 http www apache org licenses terms and conditions for use reproduction and distribution 1 definitions license shall",
        "the work and for which the editorial revisions annotations elaborations or other modifications represent as a whole an original work of authorship for the",
        "derivative works in source or object form 3 grant of patent license subject to the terms and conditions of this license each contributor hereby",
        "the derivative works and d if the work includes a notice text file as part of its distribution then any derivative works that you",
        "agreement you may have executed with licensor regarding such contributions 6 trademarks this license does not grant permission to use the trade names trademarks",
        "you may choose to offer and charge a fee for acceptance of support warranty indemnity or other liability obligations and or rights consistent with",
    ],
    "Artistic-1.0": [
        "the artistic license preamble the intent of this document is to state the conditions under which a package may be copied such that the",
        "time of people involved and so on you will not be required to justify it to the copyright holder but only to the computing",
        "notice in each changed file stating how and when you changed that file and provided that you do at least one of the following",
        "of the following a distribute a standard version of the executables and library files together with instructions in the manual page or equivalent on",
        "of yours by linking this shall be construed as a mere form of aggregation provided that the complete standard version of the interpreter is",
        "to emulate subroutines and variables of the language defined by this package shall not be considered part of this package but are the equivalent",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "BSD-3-Clause": [
        "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    ],
    "BSL-1.0": [
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    ],
    "CC0-1.0": [
        "creative commons legal code cc0 1 0 universal creative commons corporation is not a law firm and does not provide legal services distribution of",
        "whatsoever and for any purposes including without limitation commercial purposes these owners may contribute to the commons to promote the ideal of a free",
        "adapt distribute perform display communicate and translate a work ii moral rights retained by the original author s and or performer s iii publicity",
        "whether now known or unknown including existing as well as future claims and causes of action in the work i in all territories worldwide",
        "the waiver is so judged affirmer hereby grants to each affected person a royalty free non transferable non sublicensable non exclusive irrevocable and unconditional",
        "to affirmer s express statement of purpose 4 limitations and disclaimers a no trademark or patent rights held by affirmer are waived abandoned surrendered",
    ],
    "GFDL-1.3": [
        "beginning of the body of the text the publisher means any person or entity that distributes copies of the document to the public a",
        "authorizes you to choose that version for the document 11 relicensing massive multiauthor collaboration site or mmc site means any world wide web server",
    ],
    "GPL-1.0": [
        "but changing it is not allowed preamble the license agreements of most software companies try to keep users at the mercy of those companies",
        "copy and distribute such modifications under the terms of paragraph 1 above provided that you also do the following a cause the modified files",
        "include source code for modules which are standard libraries that accompany the operating system on which the executable file runs or for standard header",
    ],
    "GPL-2.0": [
        "authors commit to using it some other free software foundation software is covered by the gnu lesser general public license instead you can apply",
        "based on the program independent of having been made by running the program whether that is true depends on what the program does 1",
    ],
    "GPL-3.0": [
        "the gnu general public license is a free copyleft license for software and other kinds of works the licenses for most software and other",
        "some devices are designed to deny users access to install or run modified versions of the software inside them although the manufacturer can do",
        "we the free software foundation use the gnu general public license for most of our software it applies also to any other work released",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice",
    ],
    "LGPL-2.0": [
        "is the first released version of the library gpl it is numbered 2 because it goes with version 2 of the ordinary gpl preamble",
        "concluded that weaker conditions might promote sharing better however unrestricted linking of non free programs would deprive the users of those programs of all",
    ],
    "LGPL-2.1": [
        "this is the first released version of the lesser gpl it also counts as the successor of the gnu library public license version 2",
        "these disadvantages are the reason we use the ordinary general public license for many libraries however the lesser license provides advantages in certain special",
        "with a modified version of the library if the user installs one as long as the modified version is interface compatible with the version",
    ],
    "LGPL-3.0": [
        "terms and conditions of version 3 of the gnu general public license supplemented by the additional permissions listed below 0 additional definitions as used",
        "minimal corresponding source for a combined work means the corresponding source for the combined work excluding any source code for portions of the combined",
        "its purpose remains meaningful or b under the gnu gpl with none of the additional permissions of this license applicable to that copy 3",
        "use are covered by this license b accompany the combined work with a copy of the gnu gpl and this license document c for",
        "otherwise be required to provide such information under section 6 of the gnu gpl and only to the extent that such information is necessary",
        "lesser general public license shall apply that proxy s public statement of acceptance of any version is permanent authorization for you to choose that",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "MPL-1.1": [
        "mozilla public license version 1 1 1 definitions 1 0 1 commercial use means distribution or otherwise making the covered code available to a",
        "make have made use practice sell and offer for sale and or otherwise dispose of the original code or portions thereof c the licenses",
        "changes you made to create that covered code and the date of any change you must include a prominent statement that the modification is",
        "not attempt to limit or alter the recipient s rights in the source code version from the rights set forth in this license if",
        "of this license no use of any covered code is authorized hereunder except under this disclaimer 8 termination 8 1 this license and the",
        "f r 2 101 oct 1995 consisting of commercial computer software and commercial computer software documentation as such terms are used in 48 c",
    ],
    "MPL-2.0": [
        "mozilla public license version 2 0 1 definitions 1 1 contributor means each individual or legal entity that creates contributes to the creation of",
        "rights other than patent or trademark licensable by such contributor to use reproduce make available modify display perform distribute and otherwise exploit its contributions",
        "its original creation s or it has sufficient rights to grant the rights to its contributions conveyed by this license 2 6 fair use",
        "disclaimers of warranty or limitations of liability contained within the source code form of the covered software except that you may alter any license",
        "2 if you initiate litigation against any entity by asserting a patent infringement claim excluding declaratory judgment actions counter claims and cross claims alleging",
        "party s ability to bring cross claims or counter claims 9 miscellaneous this license represents the complete agreement concerning the subject matter hereof if",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software",
    ],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely",
    ],
}
